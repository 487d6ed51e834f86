"""From raw documents to training batches, in five stages.

Documents whose language cannot be told go first, then copies and near copies; the sources that are
left are mixed to their target weights, and the mix is packed into padded batches. Every stage but the
last returns the columns of `documents`, and its result is written out before the next one reads it.
Further columns pass through unchanged, whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendframe.llm import exact_copies, jobs, language, mixing, near_copies, packing
from spendframe.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is told with confidence. Languages are learnt from labelled rows.

    Null texts and texts without a letter have no language, so they go.
    """
    rows = docs.select("text", F.struct("*").alias("document"))
    found = language.identify(rows, language.learn_dictionaries(docs))
    return found.where("lang_accepted").select("document.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text: the one with the largest id."""
    return exact_copies.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each class of near copies: the one with the smallest id."""
    return near_copies.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each as many times as the mix takes it."""
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    taken = mixing.mix(jobs.with_quality(spark, sized, tables_dir)).groupBy("doc_id").agg(F.max("epochs").alias("epochs"))
    times = taken.where("epochs > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("epochs"))))
    return docs.alias("d").join(times.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id"))).select("d.*")


def packed_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in padded batches, by its length in words."""
    return packing.pack(docs.select("doc_id", mixing.word_count().alias("length")))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("mix", mixed_sources),
    ("pack", packed_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the batches."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
