"""Near copies: all texts that share most of their word 5-grams, by a chosen-path join.

Two texts are near copies if their sets of shingles (runs of five words) have a Jaccard similarity of
0.8 or more. The join finds candidates by splitting the corpus along sampled shingles: in each run a
text follows the path of its own sample, and similar texts are likely to have drawn the same one.
Buckets that are still crowded are split again on the next sample; small ones are compared by brute
force on compact sketches, and those that stay crowded are dealt into blocks that are compared two by
two, each two in a group of their own. A pair of similarity s meets in a run with chance s for each split, so
repeated runs bring the share of missed pairs below `1 - RECALL`.

What meets and looks alike forms loose groups, which only say where links can be. Within them the whole
texts are compared, in blocks, which decides every link exactly. No list of pairs is ever written: a
block returns for each text how many it is linked to and one text of its class.

Texts with the same shingles are joined first and travel as one row, so exact copies cost nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.llm.components import components
from spendframe.llm.storage import stored
from spendframe.llm.wordhash import mix, slices, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3  #: splits that a run can make
BUCKET_ROWS = 1_000  #: a bucket with more texts is split again while the run has samples left, then dealt into blocks
SKETCH_BYTES = 128
LOOSE = 0.6  #: sketches this alike may belong to texts of SIMILARITY
SAME = 0.97  #: what is this alike to a text is covered by the comparisons of that text
BLOCK_ROWS = 512
TASK_CHARS = 8_000_000
_CELLS = 8_000_000

#: Runs until pairs of SIMILARITY are found with chance RECALL, though every split is needed.
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))

_BINS = np.arange(SKETCH_BYTES, dtype=np.uint64) << np.uint64(64 - int(math.log2(SKETCH_BYTES)))

#: For each range of hashes, itself and then all others in an order of its own.
_LENDERS = mix(np.arange(SKETCH_BYTES**2, dtype=np.uint64)).reshape(SKETCH_BYTES, SKETCH_BYTES)
np.fill_diagonal(_LENDERS, 0)
_LENDERS = np.argsort(_LENDERS, axis=1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer than five words is one shingle."""
    words, sets = words_of(texts), []
    counts = words.counts
    for first, count in zip(words.first.tolist(), counts.tolist()):
        size = min(count, SHINGLE_WORDS)
        at = np.arange(first, first + count - size + 1) if count else np.zeros(0, np.int64)
        sets.append(np.unique(words.sequence_hash(at, size, seed=size)))
    return sets


def sketch(shingles: np.ndarray) -> bytes:
    """A byte for each range of hashes, from the smallest one in it; alike sets have alike bytes.

    An empty range borrows from the first filled one in its own order. So the shingles of a short text
    fill about as many bytes each, and the share of equal bytes stays near the similarity.
    """
    place = np.searchsorted(shingles, _BINS)
    filled = np.diff(place, append=len(shingles)) > 0
    if not filled.all():
        place = place[_LENDERS[np.arange(SKETCH_BYTES), filled[_LENDERS].argmax(1)]]
    least = shingles[place]
    return (mix(least) & np.uint64(0xFF)).astype(np.uint8).tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text) with a word: doc_id, set_a, set_b, samples, sketch.

    Equal `set_a` and `set_b` mean equal sets of shingles.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                sets = shingle_sets(texts)
                keep = [i for i, s in enumerate(sets) if len(s)]
                if not keep:
                    continue
                every = np.concatenate([sets[i] for i in keep])
                starts = np.cumsum([0, *(len(sets[i]) for i in keep[:-1])])
                sums = [np.add.reduceat(mix(every, seed), starts).view(np.int64) for seed in (1, 2)]
                samples = np.stack([np.minimum.reduceat(mix(every, seed), starts) for seed in range(3, 3 + RUNS * DEPTH)], axis=1)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array([at + i for i in keep])),
                    "set_a": pa.array(sums[0]),
                    "set_b": pa.array(sums[1]),
                    "samples": pa.array(list(samples.view(np.int64)), pa.list_(pa.int64())),
                    "sketch": pa.array([sketch(sets[i]) for i in keep], pa.binary()),
                })

    schema = "doc_id long, set_a long, set_b long, samples array<long>, sketch binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, schema)


def _chosen_paths(texts: DataFrame) -> DataFrame:
    """(key, doc_id): the bucket of every text in every run, crowded ones split on further samples.

    A bucket that is crowded after the last split has a key for every two of its blocks.
    """
    run = F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run")
    own = F.slice("samples", F.col("run") * DEPTH + 1, F.lit(DEPTH))
    paths = texts.select("doc_id", "samples", run).select("doc_id", own.alias("samples"), F.xxhash64("run", own[0]).alias("key"))
    for split in range(1, DEPTH):
        paths = stored(paths, "near-copies-paths")
        crowded = paths.groupBy("key").count().where(F.col("count") > BUCKET_ROWS).select("key", F.lit(True).alias("crowded"))
        deeper = F.when(F.col("crowded"), F.xxhash64("key", F.col("samples")[split])).otherwise(F.col("key"))
        paths = paths.join(crowded, "key", "left").select("doc_id", "samples", deeper.alias("key"))
    paths = stored(paths.select("doc_id", "key"), "near-copies-paths")
    blocks = F.ceil(F.col("count") / BUCKET_ROWS).alias("blocks")
    shared = paths.join(paths.groupBy("key").count().where("count > 1").select("key", blocks), "key")
    block, last = F.pmod(F.xxhash64("doc_id"), "blocks"), F.col("blocks") - 1
    # a lone block meets itself; of several, each meets all others, and its own texts along with them
    others = F.when(last == 0, F.array(last)).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), last), F.col("block")))
    dealt = shared.withColumn("block", block).select("*", F.explode(others).alias("other"))
    two = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select(F.when(last == 0, F.col("key")).otherwise(two).alias("key"), "doc_id")


def alike(ids: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all texts of a bucket whose sketches are alike, fewer than there are texts.

    Each text in turn is compared with all that are left, and linked to those it is not connected with
    yet. Those nearly equal to it need no turn of their own: whatever they are similar to is alike
    enough to this one.
    """
    part, left = np.arange(len(ids)), np.arange(len(ids))
    while len(left) > 1:
        same = (sketches[left] == sketches[left[0]]).mean(1)
        near = np.unique(part[left[same >= LOOSE]])
        if len(near) > 1:
            for other in near[1:].tolist():
                yield int(ids[near[0]]), int(ids[other])
            part[np.isin(part, near)] = near[0]
        left = left[1:][same[1:] < SAME]


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Loose links (a, b) within each run of equal keys; a bucket may span batches."""
    held: list[pa.RecordBatch] = []

    def compare(table: pa.Table) -> pa.RecordBatch:
        keys, ids = table.column("key").to_numpy(), table.column("doc_id").to_numpy()
        joined = b"".join(table.column("sketch").to_pylist())
        sketches = np.frombuffer(joined, np.uint8).reshape(-1, SKETCH_BYTES)
        cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]).tolist()
        links = {link for a, b in zip(cuts, cuts[1:]) for link in alike(ids[a:b], sketches[a:b])}
        return pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        last = int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1])
        if held and (last or held[-1].column("key")[0].as_py() != keys[0]):
            yield compare(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        elif last:
            yield compare(pa.Table.from_batches([batch.slice(0, last)]))
        held.append(batch.slice(last))
    if held:
        yield compare(pa.Table.from_batches(held))


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of SIMILARITY or more, as a square of booleans."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    distinct, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column = np.cumsum(shared) - 1
    owner, token = owner[shared[token]], column[token[shared[token]]]
    common = np.zeros((len(sets), len(sets)))
    step, order = max(1, _CELLS // len(sets)), np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    for start in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(token, [start, start + step])
        holds = np.zeros((len(sets), min(step, int(shared.sum()) - start)), np.float32)
        holds[owner[a:b], token[a:b] - start] = 1
        common += holds @ holds.T
    either = sizes[:, None] + sizes[None, :] - common
    found = common >= SIMILARITY * either - 1e-9
    np.fill_diagonal(found, False)
    return found


def _links(table: pa.Table) -> pa.Table:
    """For texts of loose groups: doc_id, its links, and the smallest text it is connected with."""
    table = table.sort_by([("group", "ascending"), ("i", "ascending"), ("j", "ascending"), ("doc_id", "ascending")])
    sets = [s for _, part in slices(table.column("text").combine_chunks()) for s in shingle_sets(part)]
    ids, copies, block = (table.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
    cell = np.stack([table.column(c).to_numpy() for c in ("group", "i", "j")], axis=1)
    cuts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]).any(1), True]).tolist()
    links, least = np.zeros(len(ids), np.int64), ids.copy()
    for a, b in zip(cuts, cuts[1:]):
        found = linked(sets[a:b])
        if cell[a, 1] != cell[a, 2]:  # two blocks: links within one are counted where it is by itself
            found &= block[a:b, None] != block[None, a:b]
        links[a:b] = found @ copies[a:b]
        near = np.arange(b - a)
        while True:
            nearer = np.minimum(near, np.where(found, near[None, :], b - a).min(1))
            if (nearer == near).all():
                break
            near = nearer
        least[a:b] = ids[a:b][near]
    return pa.table({"doc_id": ids, "links": links, "least": least})


def find_near_copies(docs: DataFrame) -> DataFrame:
    """The class of every row of `docs` (doc_id, text): doc_id, class_id, n_links.

    `class_id` is the smallest id among all texts connected by links, and `n_links` the number of other
    rows that the row is linked to. Texts without a word, null ones included, are linked to nothing.
    A text of one to four words is linked to texts with the same words. Rows that repeat an id are
    rows of their own.
    """
    signed = stored(signatures(docs), "near-copies-signatures")
    texts = stored(
        signed.groupBy("set_a", "set_b").agg(
            F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("samples").alias("samples"), F.first("sketch").alias("sketch")
        ),
        "near-copies-texts",
    )
    buckets = _chosen_paths(texts).join(texts.select("doc_id", "sketch"), "doc_id")
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    loose = buckets.select("key", "doc_id", "sketch").repartition(parts, "key").sortWithinPartitions("key")
    groups = components(loose.mapInArrow(_compare_buckets, "a long, b long")).withColumnRenamed("component", "group")

    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    members = (
        groups.join(sizes, "group")
        .join(texts.select(F.col("doc_id").alias("node"), "copies"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    )
    whole = stored(
        docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(members, "node").dropDuplicates(["node", "text"]), "near-copies-members"
    )
    tasks = math.ceil((whole.agg(F.sum(F.length("text")).alias("chars")).first().chars or 0) / TASK_CHARS) + 1
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = whole.select("*", other).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.xxhash64("group", "i", "j"))
    found = stored(
        pairs.select(task.alias("task"), "group", "i", "j", "block", F.col("node").alias("doc_id"), "copies", "text")
        .groupBy("task")
        .applyInArrow(_links, "doc_id long, links long, least long"),
        "near-copies-links",
    )
    classes = components(found.select(F.col("doc_id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    per_text = (
        texts.select("doc_id", "set_a", "set_b", "copies")
        .join(links, "doc_id", "left")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "set_a", "set_b",
            F.coalesce("component", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    worded = signed.select("doc_id", "set_a", "set_b").join(per_text, ["set_a", "set_b"]).select("doc_id", "class_id", "n_links")
    own = F.col("doc_id").cast("long")
    empty = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return worded.unionByName(empty.select(own.alias("doc_id"), own.alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose id is the smallest of their class, with their columns unchanged."""
    classes = find_near_copies(docs.select("doc_id", "text"))
    stays = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id")
    return docs.alias("d").join(stays.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")), "left_semi")
