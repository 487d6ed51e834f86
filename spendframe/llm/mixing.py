"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Each document draws an exponential key divided by its quality weight; small keys come first, so a
document twice as good is about twice as likely to be drawn early. Within a source, documents are
sorted by key and their sizes summed until the source's token budget is reached. A source whose
target exceeds its size is first taken whole, as often as it fits, and only the rest is sampled.

Keys come from a hash of the document id, so a rerun gives the same mix. No source is sorted in one
task: keys are cut into ranges, whose sizes are added up first, so each range knows the words before
it and is summed by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendframe.llm.storage import stored

MAX_EPOCHS = 3
RANGE_ROWS = 10_000
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text as a long: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, 3, ... for sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (((place - 1) % 3) + 1).cast("double"))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add `target` to (source, source_size, weight): all sizes shared out by weight.

    A target stops at `max_epochs` times its source's size; what is left over goes to the other
    sources by weight, until none is above. Each pass adds up the sources in Spark and settles at
    least one more source, or ends.
    """
    limit = F.col("source_size") * float(max_epochs)
    per_weight = 0.0
    while True:
        full = limit <= F.col("weight") * per_weight
        sums = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("settled"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        share = (sums.total - sums.settled) / sums.weight if sums.weight else per_weight
        if share <= per_weight * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * per_weight))
        per_weight = share


def mix(docs: DataFrame, max_epochs: int = MAX_EPOCHS, range_rows: int = RANGE_ROWS) -> DataFrame:
    """How much of each document the mix takes.

    `docs` has doc_id, source, size (long, not null) and quality (a positive weight; null or
    another value counts as 1). Returns doc_id, source, size, source_size, target, epochs (how
    often the document is taken) and taken (its words in the mix). Rows that repeat an id are
    taken or left on their own. The words taken from a source miss its target by half a document
    at most. Documents of size 0 are in each complete epoch of their source and add no words.
    """
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    chance = (F.pmod(F.xxhash64(F.lit("mix"), F.col("doc_id")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = stored(
        docs.select("doc_id", "source", "size", (-F.log(chance) / quality).alias("key")), "mixing-keys"
    )
    ranges = max(1, math.ceil(drawn.count() / range_rows))
    drawn = drawn.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * ranges))

    by_range = drawn.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = stored(by_range, "mixing-ranges")
    sources = stored(repeating_weights(sizes.groupBy("source").agg(F.sum("range_size").alias("source_size"))), "mixing-sources")
    targets = source_targets(sources, max_epochs)
    before = Window.partitionBy("source").orderBy("range")
    starts = (
        sizes.withColumn("range_start", F.sum("range_size").over(before) - F.col("range_size"))
        .alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(F.col("r.source").alias("_source"), F.col("r.range").alias("_range"), "range_start", "source_size", "target")
    )
    start = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("whole") * F.col("source_size")
    drawn_too = (F.col("size") > 0) & (F.col("range_start") + F.col("start") + F.col("size") / 2 <= rest)
    return (
        drawn.withColumn("start", start - F.col("size"))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .withColumn("whole", whole)
        .withColumn("epochs", (F.col("whole") + drawn_too.cast("int")).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "epochs", (F.col("epochs") * F.col("size")).alias("taken"))
    )
