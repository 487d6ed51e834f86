"""Copies, passages, neighbours, mixing and packing against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from spendframe.llm import exact_copies, mixing, near_copies, neighbours, packing, repeated_passages

DOCS = "doc_id long, text string"


def text(rng, words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def test_exact_copies(spark):
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "a "), (6, "b"), (7, "a")] + [(i, f"t{i}") for i in range(10, 40)]
    found = {r.doc_id: r for r in exact_copies.find_copies(spark.createDataFrame(rows, DOCS), bucket_texts=4).collect()}
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    assert len(found) == len(rows)
    for t, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_dropping_copies_moves_rows_once(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (None, "b", "x"), (2, "b", "y"), (None, "c", "y"), (3, None, "z"), (4, "", "z")]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # as with tables too large to be sent to every task
    try:
        kept = exact_copies.drop_copies(spark.createDataFrame(rows, f"{DOCS}, stays string"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a", "x"), (2, "b", "y"), (4, "", "z"), (None, "c", "y")]
    assert len(re.findall(r" Exchange ", plan)) == 2  # the rows, and the places of those that stay


def test_texts_with_one_key_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "_key", lambda text: F.xxhash64(F.substring(text, 1, 1)))
    rows = [(i, f"{'abc'[i % 3]}{i % 12}") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    index = exact_copies.build_index(docs, bucket_texts=1).collect()
    assert sorted(r.chain for r in index) == sorted([1, 2, 3, 4] * 3)
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_copies.find_copies(docs, bucket_texts=1).collect()}
    assert found == {i: (48 + i % 12, 5) for i, _ in rows}


def test_directory_doubles_until_buckets_fit(spark):
    close = [(i << 58,) for i in range(16)]  # keys that differ only after their second bit
    bits, directory = exact_copies.grow_directory(spark.createDataFrame(close, "key long"), 4)
    assert bits == 4
    assert {bucket for _, bucket, _ in directory} == {0, 1, 2, 3, 4, 8}


def test_directory_splits_only_full_buckets():
    directory = exact_copies.split_buckets({0: 9, 1: 1, 2: 1, 3: 1}, 2, 5)
    assert directory == [(0, 0, 2), (1, 1, 2), (2, 2, 1), (3, 2, 1)]


def test_repeated_passages(spark):
    rng = random.Random(3)
    shared, size = text(rng, 50), repeated_passages.WINDOW
    rows = [(i, f"{text(rng, 5 + i)} {shared} {text(rng, 20)}") for i in range(6)]
    rows += [(10, text(rng, 100)), (11, None), (12, ""), (13, "x " * 60), (14, " ".join(shared.split()[:34])), (15, text(rng, 34))]
    words = {i: (t or "").split() for i, t in rows}
    times = Counter(tuple(w[k : k + size]) for w in words.values() for k in range(len(w) - size + 1))
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - size + 1) if times[tuple(w[k : k + size])] > 1 for j in range(size)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    cut = repeated_passages.remove_repeats(spark.createDataFrame(rows, DOCS), chunk_chars=500)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in cut.collect()} == expected


def near_copy_classes(rows):
    """(class, links) of every row, by comparing all pairs."""

    def shingles(t):
        w = (t or "").split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets, links, parent = {i: shingles(t) for i, t in rows}, Counter(), {i: i for i, _ in rows}
    for a, b in combinations(sorted(sets), 2):
        both = sets[a] & sets[b]
        if both and len(both) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
            old, new = sorted((parent[a], parent[b]), reverse=True)
            parent = {i: new if p == old else p for i, p in parent.items()}
    return {i: (parent[i], links[i]) for i in sets}


def test_near_copies(spark):
    rng = random.Random(5)
    rows = [(100, None), (101, ""), (102, "two words"), (103, "two  words"), (104, "other words")]
    for group in range(12):
        base = text(rng, 120).split()
        for copy in range(4):
            changed = list(base)
            for at in rng.sample(range(120), copy):
                changed[at] = "changed"
            rows.append((group * 4 + copy, " ".join(changed)))

    found = near_copies.find_near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == near_copy_classes(rows)
    assert len(found) == len(rows)


def test_short_near_copies(spark):
    rng, rows = random.Random(11), []
    for pair in range(300):
        size = 10 + pair % 41
        shift = (size - 4) // 9  # as far as near copies can be moved against each other
        base = text(rng, size + shift).split()
        rows += [(2 * pair, " ".join(base[:size])), (2 * pair + 1, " ".join(base[shift:] if shift else base[1:]))]
    found = near_copies.find_near_copies(spark.createDataFrame(rows, DOCS)).collect()
    expected = near_copy_classes(rows)
    assert sum(links for _, links in expected.values()) == len(rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == expected


def test_runs_find_pairs_that_need_every_split():
    missed = (1 - near_copies.SIMILARITY**near_copies.DEPTH) ** near_copies.RUNS
    assert missed <= 1 - near_copies.RECALL + 1e-12


def test_crowded_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET_ROWS", 20)
    rng = random.Random(13)
    base, rows = text(rng, 150).split(), []
    for i in range(150):
        changed = list(base)
        for at in rng.sample(range(150), 2):
            changed[at] = f"changed{i}"
        rows.append((i, " ".join(changed)))
    docs = spark.createDataFrame(rows, DOCS)
    buckets = near_copies._chosen_paths(near_copies.signatures(docs)).groupBy("key").count()
    assert max(r["count"] for r in buckets.collect()) <= 3 * 20  # two blocks, unevenly filled
    found = near_copies.find_near_copies(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == near_copy_classes(rows)


def test_nearest_is_exact_without_relaxing(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table.where("vec_id % 100 = 0"), table, k=10, shard_rows=200).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, round(r.score, 9)))
    assert set(found) == {0, 100, 200, 300, 400, 500}
    for q, near in found.items():
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = sorted((round(d, 9), i) for i, d in enumerate(away) if i != q)[:10]
        assert near == [(i, d) for d, i in best]


def test_mix_meets_targets(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(0, 50), rng.choice([None, 0.5, 2.0])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    found = mixing.mix(docs, range_rows=100).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mixing.mix(docs, range_rows=100).collect())
    taken, target = Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.epochs * r.size <= 3 * r.size and r.target <= 3 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert abs(sum(target.values()) - sum(size for _, _, size, _ in rows)) < 1e-3


def test_boundaries_have_the_least_padding():
    rng = random.Random(2)
    cells = [(n, d, n * d) for n, d in ((n, rng.randrange(1, 30)) for n in rng.sample(range(1, 200), 9))]

    def padding(ends):
        return sum(d * min(e for e in ends if e >= n) - t for n, d, t in cells)

    longest = max(n for n, _, _ in cells)
    least = min(padding([*ends, longest]) for ends in combinations([n for n, _, _ in cells if n != longest], 2))
    found = packing.best_boundaries(cells, 3)
    assert len(found) <= 3 and padding(found) == least
    assert packing.best_boundaries([]) == []


def test_pack_fills_batches(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 0, 5000, *range(1, 90)])) for i in range(700)]
    found = packing.pack(spark.createDataFrame(rows, "doc_id long, length long"), buckets=4, batch_tokens=1000, shard_rows=100).collect()
    assert len(found) == len(rows)
    batches = defaultdict(list)
    for r in found:
        if r.length:
            assert r.length <= r.padded_length
            batches[r.bucket, r.batch].append(r)
        else:
            assert (r.bucket, r.batch, r.slot) == (-1, None, None)
    for (bucket, batch), members in batches.items():
        room = max(1, 1000 // members[0].padded_length)
        assert sorted(m.slot for m in members) == list(range(len(members)))
        assert len(members) == room or (bucket, batch + 1) not in batches and len(members) < room


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    for result in (exact_copies.find_copies(docs), repeated_passages.remove_repeats(docs), near_copies.find_near_copies(docs)):
        assert result.count() == 0
    assert packing.pack(spark.createDataFrame([], "doc_id long, length long")).count() == 0
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, size long, quality double")).count() == 0


def test_pipeline_on_sample_tables(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 0 and packed.where("length > padded_length").count() == 0
