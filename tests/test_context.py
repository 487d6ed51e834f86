"""Steps that are stored before later ones read them."""

from pyspark.sql import functions as F

from spendframe.context import durable


def test_later_steps_read_only_the_columns_they_use(spark):
    rows = spark.range(100).select("id", F.col("id").cast("string").alias("note"), (F.col("id") % 3).alias("part"))
    kept = durable(spark, rows)
    assert kept.schema.simpleString() == rows.schema.simpleString()
    assert sorted(kept.collect()) == sorted(rows.collect())
    plan = kept.select("part")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<part:bigint>" in plan
    assert durable(spark, rows.where("id < 0")).count() == 0
