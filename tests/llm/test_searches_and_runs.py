"""Vector products, ranked lexical search and periodic runs against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendframe.llm import lexical_ranking, periodic_runs, vector_products

VECTORS = "vec_id long, embedding array<float>, note string, vector int"


def best_products(rows, k):
    whole = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v, *_ in rows}
    return {
        (q, rank, i, s)
        for q in whole
        if q % 50 == 0
        for rank, (s, i) in enumerate(sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:k], 1)
        for s in [-s]
    }


@pytest.mark.parametrize("width", [1, 7, 48])
def test_largest_products(spark, width):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    rows = [(i, (centres[i % 6] + rng.normal(size=width) / 20).round(1).tolist(), "x", 1) for i in range(700)]
    rows += [(700, [0.0] * width, None, None), *((800 + i, rows[3][1], None, None) for i in range(9))]
    odd = [(900, None), (950, [float("nan")] * width), (951, [float("inf")] * width), (952, [None] * width), (None, [1.0] * width)]
    odd += [(953, [3e38] * width), (954, [1.0] * (width + 1)), (955, [])]
    table = spark.createDataFrame(rows + [(i, v, None, None) for i, v in odd] + rows[:1], VECTORS)
    found = vector_products.largest_products(table.where("vec_id % 50 = 0"), table, tile_numbers=200 * width)
    assert {tuple(r) for r in found.collect()} == best_products(rows, 5)


def test_products_beyond_doubles_are_exact():
    rng = np.random.default_rng(3)
    held = rng.integers(2**26, 2**27, (40, 4)).astype(float)
    _, ids, found = vector_products.search(held[:1], np.array([0]), held, np.arange(40), 3)
    exact = sorted(((-sum(int(a) * int(b) for a, b in zip(held[0], v)), i) for i, v in enumerate(held) if i))[:3]
    assert list(zip((-found).tolist(), ids.tolist())) == exact


def test_segment_statistics_bound_products():
    vectors = np.random.default_rng(4).normal(size=(50, 21))
    for length in vector_products.SEGMENTS:
        statistics = vector_products.segment_statistics(vectors, length)
        assert (statistics @ statistics.T >= vectors @ vectors.T - 1e-9).all()


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    two = spark.createDataFrame([(0, [1.0], None, 1), (3, [2.0], None, 1)], VECTORS)
    assert vector_products.largest_products(none, none).count() == 0
    assert vector_products.largest_products(two, none).count() == 0
    assert [tuple(r) for r in vector_products.largest_products(two.where("vec_id = 0"), two).collect()] == [(0, 1, 3, 2 * 256**2)]


def ranked(items, docs, k=10):
    find = re.compile(lexical_ranking.TERM).findall
    lower = {c: c + 32 for c in range(65, 91)}
    counts = [(i, Counter(find((t or "").translate(lower)))) for i, t in docs]
    held = Counter(term for _, c in counts for term in c)
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i] |= set(find((t or "").translate(lower)))
    rows = set()
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scores.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1) if s}
    return rows


@pytest.fixture
def small_tiles(monkeypatch):
    for name, size in (("QUERY_TILE", 3), ("TERM_TILE", 5), ("DOCUMENT_TILE", 7), ("_PIECE", 20)):
        monkeypatch.setattr(lexical_ranking, name, size)


def test_ranked_documents(spark, small_tiles):
    rng = random.Random(8)
    words = ["Tea", "tea", "ÄRGER", "ärger", "don't", "x1", "naïve", "日本", *(f"w{i}" for i in range(60))]

    def text(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))

    docs = [(i, text(rng.randrange(1, 60))) for i in range(150)] + [(200, None), (201, ""), (202, "?!"), (203, text(5000))]
    docs += [(300 + i, docs[4][1]) for i in range(30)]
    items = [(i, text(rng.randrange(1, 25))) for i in range(12)] + [(20, None), (21, ""), (22, "unseen"), (0, text(3)), (1, text(3))]
    tables = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in lexical_ranking.rank_documents(*tables).collect()} == ranked(items, docs)
    assert {tuple(r) for r in lexical_ranking.rank_documents(*tables, k=3, block_chars=150).collect()} == ranked(items, docs, 3)


def test_ranking_without_rows(spark):
    items = spark.createDataFrame([(1, "tea"), (None, "tea")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "tea", 1), (5, None, 1)], "doc_id long, text string, score int")
    assert lexical_ranking.rank_documents(items, docs).count() == 0
    assert lexical_ranking.rank_documents(items.limit(0), docs).count() == 0
    assert lexical_ranking.rank_documents(items, docs.limit(0)).count() == 0


def runs_by_comparison(words, least):
    """All runs, by comparing the words with themselves at every distance."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            if end > start and length >= max(least, 2 * period) and all(run[q:] != run[:-q] for q in range(1, period)):
                found.add((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_longest_lyndon_words():
    rng = random.Random(9)
    for _ in range(300):
        symbols = [rng.randrange(3) for _ in range(rng.randrange(1, 20))]
        fixed = np.array([False] * len(symbols) + [True])
        found = periodic_runs.longest_lyndon(np.array([*symbols, 9]), fixed)[:-1]
        for i in range(len(symbols)):
            ends = [j for j in range(i + 1, len(symbols) + 1) if all(symbols[i:j] < symbols[k:j] for k in range(i + 1, j))]
            assert found[i] == max(ends) - i


@pytest.mark.parametrize("least", [1, 12])
def test_runs(spark, least):
    rng, rows = random.Random(least), [(900, None), (901, ""), (902, " \n"), (903, "a " * 3000), (904, "a b c " * 9)]
    for i in range(200):
        size = rng.choice([1, 2, 3, 6])
        words = [f"w{rng.randrange(size)}" for _ in range(rng.randrange(60))]
        at, cycle = rng.randrange(len(words) + 1), [f"c{rng.randrange(4)}" for _ in range(rng.randrange(1, 9))]
        rows.append((i, " ".join(words[:at] + cycle * rng.randrange(5) + words[at:])))
    rows.append(rows[-1])
    found = periodic_runs.find_runs(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, runs int"), least).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        expected = runs_by_comparison(words, least)
        again = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), expected)
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in again)


def test_runs_of_an_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
