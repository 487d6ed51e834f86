"""Ranked lexical search of many queries at once, as products of dense matrices.

A document scores the weights of the terms it shares with a query, times the document's impact for the term.
The terms of the queries are few, so texts are reduced to their counts of these terms in one pass. Then tiles
of queries (terms by weight) are multiplied with tiles of documents (terms by impact). Weights and impacts are
whole numbers, and a tile has so few terms that its sums stay below 2^53, where doubles are exact; tiles are
added up as 64-bit integers. Scores are thus the same for any order of rows and any tiling, and ties are real.

Queries are taken in blocks of bounded text, one pass over the documents for each block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.llm.storage import stored

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_CHARS = 1 << 23  #: text of the queries that are searched for in one pass
QUERY_TILE, TERM_TILE, DOCUMENT_TILE = 512, 4_096, 1_024
MOST_IMPACT = 10**6
_PIECE = 1 << 20
_LAST = 1 << 6  #: groups in which a query's best are compared before all of them are
#: Bytes of a text: letters A to Z in lower case, all that separates terms as a space.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def count_terms(text: bytes | None) -> tuple[int, Counter[bytes]]:
    """Terms of a UTF-8 text with repeats, and how often each occurs. Long texts are read in pieces."""
    total, counts, at, text = 0, Counter(), 0, (text or b"").translate(_FOLDED)
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        terms = text[at:end].split()
        total += len(terms)
        counts.update(terms)
        at = end
    return total, counts


class QueryTiles:
    """Queries as rows of term numbers, cut into tiles with compact vocabularies."""

    def __init__(self, terms: list[np.ndarray], weight: np.ndarray) -> None:
        self.weight, self.tiles = weight, []
        most_terms = int(min(TERM_TILE, (2**53 - 1) // (MOST_IMPACT * max(1, weight.max(initial=0)))))
        for at in range(0, len(terms), QUERY_TILE):
            rows = terms[at : at + QUERY_TILE]
            query = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            vocabulary, column = np.unique(np.concatenate(rows), return_inverse=True)
            parts = []
            for start in range(0, len(vocabulary), most_terms):
                here = (column >= start) & (column < start + most_terms)
                parts.append((vocabulary[start : start + most_terms], query[here], column[here] - start))
            self.tiles.append((at, len(rows), parts))

    def scores(self, documents: int, document: np.ndarray, term: np.ndarray, impact: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each tile of queries, its first query and the scores of all its queries and the documents."""
        column = np.full(len(self.weight), -1)
        for at, queries, parts in self.tiles:
            total = np.zeros((queries, documents), np.int64)
            for vocabulary, query, place in parts:
                column[vocabulary] = np.arange(len(vocabulary))
                known = column[term] >= 0
                impacts = np.zeros((len(vocabulary), documents))
                impacts[column[term[known]], document[known]] = impact[known]
                weights = np.zeros((queries, len(vocabulary)))
                weights[query, place] = self.weight[vocabulary[place]]
                total += (weights @ impacts).astype(np.int64)
                column[vocabulary] = -1
            yield at, total


class BestDocuments:
    """The `k` best documents of each query so far; equal scores go by the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.least = k, np.zeros(queries, np.int64)
        self.rows = [np.zeros(0, np.int64)] * 3  # query, document, score

    def add(self, at: int, ids: np.ndarray, scores: np.ndarray) -> None:
        least = self.least[at : at + len(scores), None]
        if scores.shape[1] > self.k:  # what ties with the tile's k-th best stays
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k, None])
        query, document = np.nonzero((scores >= least) & (scores > 0))
        new = (query + at, ids[document], scores[query, document])
        query, document, score = (np.concatenate(pair) for pair in zip(self.rows, new))
        order = np.lexsort((document, -score, query))
        query, document, score = query[order], document[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.k - 1]] = score[place == self.k - 1]
        self.rows = [x[place < self.k] for x in (query, document, score)]


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Of each document its number of terms, and which of the vocabulary it has how often."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                size, counts = count_terms(text.as_py())
                known = [(vocabulary[t], n) for t, n in counts.items() if t in vocabulary]
                sizes.append(size)
                terms.append([t for t, _ in known])
                times.append([n for _, n in known])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "size", "terms", "times"])

    return docs.mapInArrow(counted, "doc_id long, size long, terms array<int>, times array<long>")


def _ranked_block(rows: list[tuple[int, list[str]]], docs: DataFrame, k: int) -> DataFrame:
    """Best documents of each task for a block of queries: item_id, doc_id, score."""
    words = sorted({term for _, terms in rows for term in terms})
    vocabulary = {word.encode(): i for i, word in enumerate(words)}
    counts = stored(_counted(docs, vocabulary), "term-counts")
    documents, terms = counts.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weight = np.full(len(words), math.floor(1000 * math.log(2 * documents + 2)), np.int64)
    for term, held in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    number = {word: i for i, word in enumerate(words)}
    queries = [np.array([number[t] for t in terms_], np.int64) for _, terms_ in rows]
    ids = np.array([item for item, _ in rows], np.int64)
    # longer than 64 bits on the way for very long texts in very large tables
    length = F.lit(90).cast("decimal(38,0)") * F.col("size") * F.lit(documents)
    padding = 10 + F.floor(length / F.lit(max(1, terms))).cast("long")
    measured = counts.where(F.size("terms") > 0).select("doc_id", padding.alias("padding"), "terms", "times")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, found = QueryTiles(queries, weight), BestDocuments(len(queries), k)
        for batch in batches:
            for at in range(0, len(batch), DOCUMENT_TILE):
                tile = batch.slice(at, DOCUMENT_TILE)
                sizes = tile.column(2).value_lengths().to_numpy()
                term, times = (tile.column(i).flatten().to_numpy() for i in (2, 3))
                impact = 10**9 * times // (1000 * times + 8 * np.repeat(tile.column(1).to_numpy(), sizes))
                for first, scores in tiles.scores(len(tile), np.repeat(np.arange(len(tile)), sizes), term, impact):
                    found.add(first, tile.column(0).to_numpy(), scores)
        query, document, score = found.rows
        yield pa.record_batch([ids[query], document, score], names=["item_id", "doc_id", "score"])

    return measured.mapInArrow(best, "item_id long, doc_id long, score long")


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 10,
    item_id: str = "item_id",
    doc_id: str = "doc_id",
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The `k` documents that score highest for each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A to Z are
    lower-cased. With N documents that have a term, L terms in all of them and df documents with a term, the
    term weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), and a document with n terms, tf times this one, adds
    w * (10^9 tf div (1000 tf + 8 m)) with m = 10 + 90 n N div L.

    Only scores above 0 count, so items may have fewer than `k` rows or none; equal scores go by the smaller
    doc_id. Null and empty texts have no terms. Items with the same id are one item with the terms of all. Rows
    without an id take no part. Each row of `docs` counts as a document. Empty tables give an empty result.
    """
    pattern, capitals = F.lit(TERM), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    folded = F.translate(F.col(text), capitals, capitals.lower())
    terms = items.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("long").alias("item_id"),
        F.explode(F.array_distinct(F.regexp_extract_all(folded, pattern, F.lit(0)))).alias("term"),
    )
    wanted = stored(terms.groupBy("item_id").agg(F.collect_set("term").alias("terms")), "query-terms")
    chars = wanted.agg(F.sum(F.length(F.array_join("terms", " ")))).first()[0] or 0
    blocks = math.ceil(chars / block_chars)
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    best = items.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        if rows:
            best = best.unionByName(_ranked_block([tuple(r) for r in rows], texts, k))
    order = [F.desc("score"), F.col("doc_id")]
    for keys in ([F.col("item_id"), F.pmod(F.xxhash64("doc_id"), F.lit(_LAST))], [F.col("item_id")]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
