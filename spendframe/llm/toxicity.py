"""Toxicity by the nearest labelled examples.

A text is compared with labelled examples by the cosine of their TF-IDF vectors, and the most similar
ones vote with their similarity. The examples are kept as an inverted index of all their words, in
blocks: for every word and block the largest weight is known, which bounds how similar anything in the
block can be. A block is skipped for a text once its bound is below the similarity of the neighbours
found, so the neighbours are exactly the nearest. Words that many examples have are kept as rows with a weight
for every example instead: adding up such rows is cheaper than following their lists.

Examples are a bounded sample of labelled texts (`examples_per_label` of each label). How rare a word is
gets counted over all documents. Every word counts, and one that tells the examples' labels apart counts
more, or a text's topic would outweigh its tone. Words of a text that no example has would only scale all its
similarities alike, so they are left out of its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXAMPLES_PER_LABEL = 2_000
LABEL_WEIGHT = 0.1  #: by how much a word's weight grows with its chi-squared of word and label
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
COMMON = 1 / 8  #: share of the examples from which a word has a row of its own

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def term_weights(text: str | None, vocabulary: dict[str, int], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The known words of a text and their TF-IDF weights, a vector of length 1; empty without any."""
    counts = {vocabulary[w]: n for w, n in Counter(_words(text)).items() if w in vocabulary}
    terms = np.fromiter(counts, np.int64, len(counts))
    weights = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * rarity[terms]
    return terms, weights / np.sqrt((weights**2).sum()) if len(terms) else weights


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at `start` and have `size` places."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


@dataclass
class ExampleIndex:
    """Labelled examples by word and block. Made by `learn`; small enough to ship to every task."""

    vocabulary: dict[str, int]
    rarity: np.ndarray
    first: np.ndarray  #: first list of each word; a list has the word's examples in one block
    block: np.ndarray  #: block of each list
    most: np.ndarray  #: largest weight in each list
    start: np.ndarray  #: first posting of each list
    example: np.ndarray  #: example of each posting
    weight: np.ndarray  #: weight of each posting
    row: np.ndarray  #: row of each common word, -1 for others, which alone have lists
    common: np.ndarray  #: a row for each common word, with its weight in every example
    toxic: np.ndarray  #: label of each example
    votes: np.ndarray  #: how many labelled texts each example stands for
    without_words: float  #: share of toxic texts among those without a word
    ids: np.ndarray

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and places of the `k` most similar examples, or of all that share a word."""
        rows = self.row[terms]
        near = np.einsum("i,ij->j", weights[rows >= 0], self.common[rows[rows >= 0]])
        terms, weights = terms[rows < 0], weights[rows < 0]
        sizes = self.first[terms + 1] - self.first[terms]
        lists, weights = _ranges(self.first[terms], sizes), np.repeat(weights, sizes)
        blocks = self.block[lists]
        bounds = np.bincount(blocks, weights * self.most[lists], -(-len(self.ids) // BLOCK_EXAMPLES))
        if len(near):
            bounds = bounds + np.maximum.reduceat(near, np.arange(0, len(near), BLOCK_EXAMPLES))
        least = np.partition(near, -k)[-k] if k < len(near) else 0.0
        likely = np.zeros(len(bounds), bool)
        likely[np.argsort(-bounds, kind="stable")[: 1 + len(bounds) // 8]] = True
        for open_ in (likely, ~likely):
            read = (open_ & (bounds * (1 + 1e-5) > least))[blocks]
            start = self.start[opened := lists[read]]
            sizes = self.start[opened + 1] - start
            postings = _ranges(start, sizes)
            near += np.bincount(self.example[postings], np.repeat(weights[read], sizes) * self.weight[postings], len(near))
            least = np.partition(near, -k)[-k] if k < len(near) else 0.0
        places = np.flatnonzero((near >= least) & (near > 0))
        places = places[np.argsort(-near[places], kind="stable")[:k]]
        return near[places], places

    def score(self, texts: pd.Series, k: int = NEIGHBOURS) -> pd.DataFrame:
        """`score` (0 to 1) and `evidence` (ids of the nearest examples) for each text."""
        scores, evidence = [], []
        for text in texts:
            near, places = self.nearest(*term_weights(text, self.vocabulary, self.rarity), k)
            votes = near**2 * self.votes[places]
            scores.append(min(1.0, float(votes @ self.toxic[places] / votes.sum())) if len(places) else self.without_words)
            evidence.append(self.ids[places].tolist())
        return pd.DataFrame({"score": np.array(scores, np.float64), "evidence": evidence})


def label_strength(rows: list[tuple[int, int, str | None]], vocabulary: dict[str, int]) -> np.ndarray:
    """Chi-squared of each word and the label, over examples (id, label, text)."""
    seen, texts = np.zeros((2, len(vocabulary))), np.zeros(2)
    for _, toxic, text in rows:
        seen[toxic, np.array([vocabulary[w] for w in set(_words(text))], np.int64)] += 1
        texts[toxic] += 1
    if not texts.all():
        return np.zeros(len(vocabulary))
    either, every = seen.sum(0), texts.sum()
    gap = seen[1] * (texts[0] - seen[0]) - seen[0] * (texts[1] - seen[1])
    return gap**2 * every / (either * np.maximum(every - either, 1) * texts[0] * texts[1])


def build_index(rows: list[tuple[int, int, str | None]], population: dict[int, int], vocabulary: dict[str, int], rarity: np.ndarray) -> ExampleIndex:
    """Index examples (id, label, text) that stand for `population` texts of each label."""
    sampled = Counter(toxic for _, toxic, _ in rows)
    vectors = [(*term_weights(text, vocabulary, rarity), i, toxic) for i, toxic, text in rows]
    bare = {y: population[y] / sampled[y] * sum(not len(t) and toxic == y for t, _, _, toxic in vectors) for y in sampled}
    without_words = bare.get(1, 0.0) / sum(bare.values()) if any(bare.values()) else 0.0
    # texts with as many words have weights of like size, so their blocks have tighter bounds
    vectors = sorted((v for v in vectors if len(v[0])), key=lambda v: (len(v[0]), v[2], v[3]))
    none = [np.zeros(0, np.int64)]
    term = np.concatenate([v[0] for v in vectors] or none)
    weight = np.concatenate([v[1] for v in vectors] or none).astype(np.float64)
    example = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
    examples_with = np.bincount(term, minlength=len(vocabulary))
    common = examples_with > COMMON * len(vectors)
    row = np.where(common, np.cumsum(common) - 1, -1)
    in_row = common[term]
    rows = np.zeros((int(common.sum()), len(vectors)))
    rows[row[term[in_row]], example[in_row]] = weight[in_row]
    term, weight, example = term[~in_row], weight[~in_row], example[~in_row]
    order = np.argsort(term, kind="stable")
    term, weight, example = term[order], weight[order], example[order]
    block = example // BLOCK_EXAMPLES
    start = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])]) if len(term) else none[0]
    return ExampleIndex(
        vocabulary, rarity, np.searchsorted(term[start], np.arange(len(vocabulary) + 1)), block[start],
        np.maximum.reduceat(weight, start) if len(term) else weight, np.r_[start, len(term)], example, weight, row, rows,
        np.array([v[3] for v in vectors], np.float64), np.array([population[v[3]] / sampled[v[3]] for v in vectors], np.float64),
        without_words, np.array([v[2] for v in vectors], np.int64),
    )


def learn(docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL) -> ExampleIndex:
    """Build the index from `labels` (doc_id, toxic) and `docs` (doc_id, text).

    Labels other than 0 and 1 are left out, as are labels without a document. Without any label the
    index is empty and every score is 0. The sample takes the ids with the smallest hash.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples_per_label)
             for label in (0, 1)]  # every task passes on no more than the limit
    sample = drawn[0].union(drawn[1])
    # the sample is bounded by examples_per_label; copies of a text would take all places among the nearest
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["toxic", "text"])

    rows = [(r.doc_id, r.toxic, r.text) for r in examples.select("doc_id", "toxic", "text").collect()]
    population = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    terms = {w: i for i, w in enumerate(sorted({w for _, _, text in rows for w in _words(text)}))}
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = known.value
        seen, count = np.zeros(len(terms) + 1, np.int64), 0
        for batch in batches:
            count += len(batch)
            for text in batch.text:
                seen[np.array([terms[w] for w in set(_words(text)) if w in terms], np.int64)] += 1
        seen[-1] = count
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"term": found, "docs": seen[found]})

    counted = docs.select("text").mapInPandas(count_documents, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    docs_with = np.zeros(len(terms) + 1, np.int64)
    docs_with[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    rarity = np.log((1 + docs_with[-1]) / (1 + docs_with[:-1])) + 1e-3
    return build_index(rows, population, terms, rarity * (1 + LABEL_WEIGHT * label_strength(rows, terms)))


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text", k: int = NEIGHBOURS) -> DataFrame:
    """Add `toxic_score` (0 to 1) and `toxic_evidence` (ids of the examples that voted) to every row.

    Null and empty texts, and texts without a word the index knows, get the share of toxic examples
    among such texts, and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return shared.value.score(texts, k)

    found = docs.withColumn("toxic_found", score(F.col(text)))
    return found.withColumns({
        "toxic_score": F.col("toxic_found.score"),
        "toxic_evidence": F.col("toxic_found.evidence"),
    }).drop("toxic_found")
