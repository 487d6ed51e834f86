"""Pack documents into padded batches with the least padding.

A batch holds sequences padded to one length, at most `batch_tokens` tokens in all. The lengths at
which padding stops (the bucket boundaries) come from a dynamic programme over the histogram of all
lengths, which finds the boundaries with the least padding for the number of buckets. Within a bucket
documents are dealt into full batches.

The histogram has a bounded number of cells whatever the corpus holds: lengths are counted in steps
of under 1% of the length. A cell knows its true longest length and its tokens, so the padding the
programme minimises is exact for boundaries at cell ends.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.llm.storage import stored

BUCKETS = 16
BATCH_TOKENS = 32_768
SHARD_ROWS = 50_000
STEP_BITS = 7


def best_boundaries(cells: list[tuple[int, int, int]], buckets: int = BUCKETS) -> list[int]:
    """Boundaries minimising padding over (longest length, documents, tokens) cells.

    At most `buckets` of them, ascending; the last is the longest length. Fewer cells than buckets
    give a boundary for each cell.
    """
    cells = sorted(cells)
    if not cells:
        return []
    longest, docs, tokens = (np.array(x, np.float64) for x in zip(*cells))
    docs, tokens = np.r_[0, docs.cumsum()], np.r_[0, tokens.cumsum()]
    n = len(cells)
    # padding[i, j]: of cells i..j in one bucket
    padding = (docs[None, 1:] - docs[:-1, None]) * longest[None, :] - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(n, -1)] = np.inf
    cost, cut = padding[0], []
    for _ in range(min(buckets, n) - 1):
        options = np.r_[0.0, cost[:-1]][:, None] + padding
        cut.append(options.argmin(0))
        cost = options.min(0)
    found, at = [], n - 1
    for step in reversed(cut):
        found.append(at)
        at = step[at] - 1
        if at < 0:
            break
    else:
        found.append(at)
    return sorted(int(longest[i]) for i in found)


def pack(docs: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Batches of `docs` (doc_id, length): doc_id, length, bucket, padded_length, batch, slot.

    `bucket` counts from 0 by padded length, `batch` within the bucket and `slot` within the batch.
    A null length counts as 0; documents of length 0 fill no slot, so they get batch and slot null
    and bucket -1. A document longer than `batch_tokens` is a batch of its own. Rows that repeat an
    id are packed each. All batches of a bucket but its last are full.
    """
    lengths = stored(
        docs.select("doc_id", F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("length")), "packing-lengths"
    )
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.col("length").cast("double"))) - STEP_BITS, F.lit(0)))
    cells = (
        lengths.where("length > 0")
        .groupBy(F.ceil(F.col("length") / step).alias("steps"), step.alias("step"))
        .agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("docs"), F.sum("length").alias("tokens"))
    )
    bounds = best_boundaries([(r.longest, r.docs, r.tokens) for r in cells.collect()], buckets)

    shards = max(1, math.ceil(lengths.count() / shard_rows))
    ends = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<int>")
    bucket = F.when(F.col("length") > 0, F.size(F.filter(ends, lambda end: end < F.col("length")))).otherwise(-1)
    dealt = lengths.withColumn("bucket", bucket).withColumn("shard", F.pmod(F.xxhash64(F.lit("pack"), "doc_id"), F.lit(shards)))
    counts = dealt.groupBy("bucket", "shard").agg(F.count(F.lit(1)).alias("rows"))
    earlier = F.sum("rows").over(Window.partitionBy("bucket").orderBy("shard")) - F.col("rows")
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("doc_id", "length")) - 1
    padded = F.when(F.col("bucket") >= 0, F.get(ends, F.col("bucket"))).cast("long")
    room = F.when(F.col("bucket") >= 0, F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1)))
    return (
        dealt.withColumn("place", place)
        .join(counts.select("bucket", "shard", earlier.alias("earlier")), ["bucket", "shard"])
        .withColumn("padded_length", padded)
        .withColumn("at", F.col("earlier") + F.col("place"))
        .select(
            "doc_id", "length", "bucket", "padded_length",
            F.floor(F.col("at") / room).alias("batch"), (F.col("at") % room).alias("slot"),
        )
    )
