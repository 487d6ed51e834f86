"""Exact duplicates through an extendible-hash index kept in shared files.

Each text has a 64-bit key; its leading bits are a slot of the directory, and slots point to buckets.
A bucket with more than `bucket_texts` keys is split on its next bit, and the directory doubles when a
bucket needs more bits than the directory has. A bucket is thus one range of keys.

One owner task takes all texts of a bucket in the order of their keys and finds the copies among them.
Texts with the same key form a chain, and each text is compared with those of its key's chain by its
bytes. Only one key's chain is in memory at a time. Texts are reduced to one of each kind within every
batch before they move, so a text that makes up a third of the corpus reaches its owner once a batch.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendframe.llm.storage import stored

BUCKET_TEXTS = 20_000
#: How often the directory may double beyond the size that evenly spread keys need.
EXTRA_DOUBLINGS = 8
#: A directory of at most this many slots (16 MB) is sent to every task; a longer one is joined by slot.
SENT_SLOTS = 1 << 20


def _key(text: Column) -> Column:
    return F.xxhash64(text)


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), _key(whole).alias("key"))


def _slot(bits: int) -> Column:
    """The leading bits of a key."""
    return F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")


def split_buckets(counts: dict[int, int], bits: int, bucket_texts: int) -> list[tuple[int, int, int]]:
    """The directory: (slot, bucket, depth) for every slot of `bits` bits.

    Starts from one bucket and splits each one that holds more than `bucket_texts` keys, until it
    fits or has used all bits. A bucket is named by its first slot.
    """
    directory, open_buckets = [], [(0, 0)]
    while open_buckets:
        first, depth = open_buckets.pop()
        width = 1 << (bits - depth)
        if depth < bits and sum(counts.get(s, 0) for s in range(first, first + width)) > bucket_texts:
            open_buckets += [(first, depth + 1), (first + width // 2, depth + 1)]
        else:
            directory += [(s, first, depth) for s in range(first, first + width)]
    return sorted(directory)


def grow_directory(keys: DataFrame, bucket_texts: int) -> tuple[int, list[tuple[int, int, int]]]:
    """(bits, directory) for a table of different keys. The directory doubles while a slot alone overfills a bucket."""
    bits = max(0, math.ceil(math.log2(max(1, keys.count()) / bucket_texts)))
    most = bits + EXTRA_DOUBLINGS
    while True:
        counts = {r.slot: r["count"] for r in keys.groupBy(_slot(bits).alias("slot")).count().collect()}
        if bits == most or max(counts.values(), default=0) <= bucket_texts:
            return bits, split_buckets(counts, bits, bucket_texts)
        bits += 1


def _larger(a, b):
    return b if a is None else a if b is None else max(a, b)


def _one_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's different texts, with their largest id and number."""
    for batch in batches:
        found: dict[str, list] = {}
        for doc_id, text, key in zip(*(column.to_pylist() for column in batch.columns)):
            entry = found.setdefault(text, [key, None, 0])
            entry[1] = _larger(entry[1], doc_id)
            entry[2] += 1
        keys, ids, sizes = zip(*found.values()) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(found, batch.schema.field("text").type),
             pa.array(ids, batch.schema.field("doc_id").type), pa.array(sizes, pa.int64())],
            ["key", "text", "keep_id", "group_size"])


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entries of buckets whose texts come in the order of their keys."""
    at, chain, ids = None, [], None  # a chain holds [text, largest id, number of copies]

    def entries(finished: list) -> pa.RecordBatch:
        columns = list(zip(*finished)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.string(), ids, pa.int64()]
        names = ["bucket", "key", "chain", "text_sha256", "keep_id", "group_size"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def close() -> list:
        return [(*at, place, hashlib.sha256(text.encode()).hexdigest(), keep_id, size)
                for place, (text, keep_id, size) in enumerate(chain, 1)]

    for batch in batches:
        ids, finished = batch.schema.field("keep_id").type, []
        for bucket, key, text, keep_id, size in zip(*(column.to_pylist() for column in batch.columns)):
            if (bucket, key) != at:
                finished += close()
                at, chain = (bucket, key), []
            same = next((entry for entry in chain if entry[0] == text), None)
            if same:
                same[1:] = _larger(same[1], keep_id), same[2] + size
            else:
                chain.append([text, keep_id, size])
        yield entries(finished)
    if chain:
        yield entries(close())


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """One row for each distinct text: bucket, key, chain, text_sha256, keep_id, group_size.

    `keep_id` is the largest id among the text's copies (null if all are null) and `chain` the
    text's place among different texts with the same key. A null text counts as empty.
    """
    keyed = _keyed(docs, doc_id, text)
    bits, directory = grow_directory(stored(keyed.select("key").distinct(), "exact-copies-keys"), bucket_texts)
    slots = docs.sparkSession.createDataFrame(directory, "slot long, bucket long, depth int")
    id_type = keyed.schema["doc_id"].dataType.simpleString()
    texts = keyed.mapInArrow(_one_of_each, f"key long, text string, keep_id {id_type}, group_size long")
    owners = len({bucket for _, bucket, _ in directory})
    return stored(
        texts.withColumn("slot", _slot(bits))
        .join(F.broadcast(slots) if len(directory) <= SENT_SLOTS else slots, "slot")
        .select("bucket", "key", "text", "keep_id", "group_size")
        .repartition(owners, "bucket")
        .sortWithinPartitions("bucket", "key")
        .mapInArrow(_chains, f"bucket long, key long, chain int, text_sha256 string, keep_id {id_type}, group_size long"),
        "exact-copies-index",
    )


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Every row of `docs` with the copy that stays: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays. Null texts equal empty ones. Rows that repeat
    both id and text are one document: each is counted and all carry the same `kept`.
    """
    index = build_index(docs, doc_id, text, bucket_texts)
    asked = _keyed(docs, doc_id, text).select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    return asked.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """The rows of `docs` that stay, one for each distinct text, with their columns unchanged.

    Rows are moved once, by text and id, which tells both those that stay and rows that repeat an id.
    """

    def place(digest: Column, row_id: Column) -> Column:
        return F.concat_ws(":", digest, row_id.cast("string"))  # without an id the digest stands alone

    own = "_" * max(map(len, docs.columns)) + "_place"  # longer than any column's name
    here = docs.withColumn(own, place(F.sha2(F.coalesce(F.col(text), F.lit("")), 256), F.col(doc_id)))
    stays = build_index(docs, doc_id, text, bucket_texts).select(place(F.col("text_sha256"), F.col("keep_id")).alias(own))
    return here.join(stays, own, "left_semi").dropDuplicates([own]).drop(own)
