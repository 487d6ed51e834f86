"""Remove passages that repeat, found through difference-cover anchors.

A window is `WINDOW` consecutive words of one text, and repeats if the same words start anywhere else.
Hashing every window of the corpus would move a row's worth of data for every word. Instead only the
words at cover positions are anchors: positions whose remainder by `PERIOD` is in `COVER`. For any two
places in any two texts there is a shift below `PERIOD` that puts both on the cover, so two equal
windows always share an anchor's `ANCHOR` words. First the anchors are compared, about a quarter of
all positions; then only windows around a shared anchor are extended to their full length and
compared, which settles the result.

Texts are dealt into chunks. A chunk sends each hash once to the hash's owner, however often it holds
it, and the owner answers with one bit for each: whether another chunk has it too. A passage that
millions of texts share is thus a few bytes from each chunk, and no owner sees more than its range of
hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.llm.wordhash import Words, slices, words_of

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)  #: every difference by PERIOD is that of two of these
ANCHOR = WINDOW - PERIOD + 1
CHUNK_CHARS = 8_000_000
OWNER_HASHES = 1_000_000

_ON_COVER = np.isin(np.arange(PERIOD), COVER)


def _positions(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes at which `length` words of one text start, and their places in the text."""
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], words.counts)
    at = np.flatnonzero(place + length <= np.repeat(words.counts, words.counts))
    return at, place[at]


def anchor_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes of the anchors and their hashes."""
    at, place = _positions(words, ANCHOR)
    at = at[_ON_COVER[place % PERIOD]]
    return at, words.sequence_hash(at, ANCHOR)


def window_hashes(words: Words, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes of the windows that hold an anchor of `shared`, and their hashes."""
    before = np.zeros(len(words.hash) + 1, np.int64)
    before[shared + 1] = 1
    before = before.cumsum()
    at, _ = _positions(words, WINDOW)
    at = at[before[at + WINDOW - ANCHOR + 1] > before[at]]
    return at, words.sequence_hash(at, WINDOW, seed=1)


def covered_words(words: Words, windows: np.ndarray) -> np.ndarray:
    """True for each word in a window that starts at one of `windows`."""
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, windows, 1)
    np.add.at(change, windows + WINDOW, -1)
    return change[:-1].cumsum() > 0


class _Chunk:
    """The words of a chunk's texts, in an order that every visit finds again."""

    def __init__(self, table: pa.Table) -> None:
        digests = [hashlib.blake2b((t or "").encode(), digest_size=8).digest() for t in table.column("text").to_pylist()]
        order = [("doc_id", "ascending"), ("digest", "ascending")]
        self.table = table.append_column("digest", pa.array(digests, pa.binary())).sort_by(order)
        self.parts = [words_of(part) for _, part in slices(self.table.column("text").combine_chunks())]


def _asked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, and how often each occurs."""
    return np.unique(hashes, return_counts=True)


def _questions(chunk: int, hashes: np.ndarray, owners: int) -> pa.Table:
    """One row for each owner: the chunk's distinct hashes in the owner's range."""
    asked, _ = _asked(hashes)
    width = 2**64 // owners + 1
    cuts = np.searchsorted(asked, np.array([i * width for i in range(1, owners)], np.uint64))
    rows = [(i, part.tobytes()) for i, part in enumerate(np.split(asked, cuts)) if len(part)]
    return pa.table({
        "owner": pa.array([i for i, _ in rows], pa.int32()),
        "chunk": pa.array([chunk] * len(rows), pa.int32()),
        "hashes": pa.array([h for _, h in rows], pa.binary()),
    })


def _answer(table: pa.Table) -> pa.Table:
    """For an owner's questions: a bit for each hash, set if more than one chunk asked for it."""
    parts = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
    every = np.concatenate(parts)
    order = np.argsort(every, kind="stable")
    ranked = every[order]
    same = ranked[1:] == ranked[:-1]
    shared = np.zeros(len(every), bool)
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    bits = np.split(shared, np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({
        "chunk": table.column("chunk").cast(pa.int32()),
        "owner": table.column("owner").cast(pa.int32()),
        "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()),
        "size": pa.array([len(b) for b in bits], pa.int32()),
    })


def _repeating(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """True for each hash that occurs again, in this chunk or another."""
    asked, times = _asked(hashes)
    answers = answers.sort_by("owner")
    bits = [
        np.unpackbits(np.frombuffer(b, np.uint8), count=n)
        for b, n in zip(answers.column("bits").to_pylist(), answers.column("size").to_pylist())
    ]
    again = (np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool)) | (times > 1)
    return again[np.searchsorted(asked, hashes)]


def _gather(parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.concatenate([h for _, h in parts]) if parts else np.zeros(0, np.uint64)


def _split(flags: np.ndarray, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """The word indexes of each part whose flag is set."""
    done = 0
    for at, _ in parts:
        yield at[flags[done : done + len(at)]]
        done += len(at)


def remove_repeats(docs: DataFrame, chunk_chars: int = CHUNK_CHARS, owner_hashes: int = OWNER_HASHES) -> DataFrame:
    """Texts of `docs` (doc_id, text) without the words of repeated windows.

    Returns doc_id, n_words, n_removed and kept_text, whose words are joined by one space. Windows are
    judged on the texts as they are, not on what is left. Null texts have no words. A text that occurs
    twice loses all its words if it has `WINDOW` of them, and shorter texts lose none. Repeated rows
    count as texts of their own.
    """
    size = docs.agg(F.sum(F.length("text")).alias("chars")).first().chars or 0
    chunks = max(1, math.ceil(size / chunk_chars))
    owners = max(1, math.ceil(size / 20 / owner_hashes))
    chunked = docs.select(
        F.col("doc_id"), F.col("text"), F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk")
    ).repartition(max(chunks, docs.sparkSession.sparkContext.defaultParallelism), "chunk")

    def anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _questions(key[0].as_py(), _gather([anchor_hashes(w) for w in _Chunk(table).parts]), owners)

    def windows_in(chunk: _Chunk, shared: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        found = [anchor_hashes(w) for w in chunk.parts]
        flags = _repeating(_gather(found), shared)
        return [window_hashes(w, at) for w, at in zip(chunk.parts, _split(flags, found))]

    def windows(key: tuple[pa.Scalar, ...], table: pa.Table, shared: pa.Table) -> pa.Table:
        return _questions(key[0].as_py(), _gather(windows_in(_Chunk(table), shared)), owners)

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(table)
        first = answers.filter(pa.compute.equal(answers.column("round"), 1))
        second = answers.filter(pa.compute.equal(answers.column("round"), 2))
        found = windows_in(chunk, first)
        flags = _repeating(_gather(found), second)
        words, removed, kept = [], [], []
        for w, at in zip(chunk.parts, _split(flags, found)):
            gone = covered_words(w, at)
            before = np.r_[0, gone.cumsum()]
            words.append(w.counts)
            removed.append(before[w.first[1:]] - before[w.first[:-1]])
            raw = w.data.tobytes()
            for a, b in zip(w.first[:-1], w.first[1:]):
                stays = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([raw[s:e] for s, e in zip(w.start[stays].tolist(), w.end[stays].tolist())]).decode())
        return pa.table({
            "doc_id": chunk.table.column("doc_id"),
            "n_words": pa.array(np.concatenate(words), pa.int64()),
            "n_removed": pa.array(np.concatenate(removed), pa.int64()),
            "kept_text": pa.array(kept, pa.string()),
        })

    question, answer = "owner int, chunk int, hashes binary", "chunk int, owner int, bits binary, size int"
    shared = chunked.groupBy("chunk").applyInArrow(anchors, question).groupBy("owner").applyInArrow(_answer, answer)
    repeated = (
        chunked.groupBy("chunk")
        .cogroup(shared.groupBy("chunk"))
        .applyInArrow(windows, question)
        .groupBy("owner")
        .applyInArrow(_answer, answer)
    )
    answers = shared.withColumn("round", F.lit(1)).unionByName(repeated.withColumn("round", F.lit(2)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        chunked.groupBy("chunk")
        .cogroup(answers.groupBy("chunk"))
        .applyInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
    )
