"""Runs of words that repeat with a period, such as a line or a menu that a text holds many times over.

A run is a stretch that repeats with a smallest period q over at least two periods and that no neighbouring
word extends. Every run holds a Lyndon word of length q (one smaller than all its own endings) that is the
longest from its place, for the usual order of words or for the reverse one. So the longest Lyndon word from
every place, under both orders, names all candidates; each is extended both ways as far as its period lasts.

The longest Lyndon words come from the first phase of a suffix sorter (Baier's grouping): suffixes start out
grouped by their first word, and groups are taken from the largest down, each lengthening the words that end
where its members begin.

Words that occur once in a stretch cannot be in a run inside it. They cut ordinary prose into pieces too short
to matter before anything is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendframe.llm.wordhash import slices

LEAST_WORDS = 12
RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def longest_lyndon(symbols: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each place; none crosses a place that is `fixed`.

    A group holds the places whose word so far is the same, and groups lie in the order of their words. When a
    group is reached from above, its word is final. A word that ends where members begin is smaller, so it grows
    by theirs, once for each member that follows in a row, and moves to a group just above its old one.
    """
    places = np.flatnonzero(~fixed)
    order = places[np.argsort(symbols[places], kind="stable")]
    first = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    members = [part.tolist() for part in np.split(order, first[1:])]
    group_of = np.zeros(len(symbols), np.int64)
    group_of[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
    group = group_of.tolist()
    size = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    ends = list(range(-1, len(symbols)))  # at each place, whose word ends before it
    growing = (~fixed).tolist()
    at = len(members) - 1
    while at >= 0:
        word = size[at]
        ready = [i for i in members[at] if group[i] == at]
        members[at] = None
        for i in ready:
            growing[i] = False
        times: dict[int, int] = {}
        for i in ready:
            owner = ends[i]
            if growing[owner]:
                ends[i + word] = owner
                times[owner] = times.get(owner, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for owner, count in times.items():
            moved.setdefault((group[owner], count), []).append(owner)
        for old, count in sorted(moved, reverse=True):
            new, upper = len(members), above[old]
            members.append(moved[old, count])
            size.append(size[old] + count * word)
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for owner in moved[old, count]:
                group[owner] = new
        at = below[at]
    return np.where(fixed, 0, np.array(size, np.int64)[group])


class CommonExtensions:
    """How far two places of a sequence agree, forwards and backwards.

    Stretches of 1, 2, 4, ... symbols have numbers, equal for equal stretches. The sequence begins and ends with
    symbols that occur nowhere else.
    """

    def __init__(self, symbols: np.ndarray, longest: int) -> None:
        self.names = [symbols.astype(np.int32)]
        while 2 ** len(self.names) <= longest:
            half, last = 2 ** (len(self.names) - 1), self.names[-1].astype(np.int64)
            pairs = (last[:-half] << 32) | last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that agree from `a` and from the later places `b` on."""
        far = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            names, step = self.names[level], 2**level
            inside = b + far < len(names)
            ahead = np.where(inside, far, 0)
            far += step * (inside & (names[np.minimum(a + ahead, len(names) - 1)] == names[np.minimum(b + ahead, len(names) - 1)]))
        return far

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols that agree before `a` and before the later places `b`."""
        far = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.names))):
            names, step = self.names[level], 2**level
            inside = a - far - step >= 0
            back = np.where(inside, far + step, 0)
            far += step * (inside & (names[np.minimum(a - back, len(names) - 1)] == names[np.minimum(b - back, len(names) - 1)]))
        return far


def recurring_pieces(text_of: np.ndarray, codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that a run may hold, and the piece of each: all its words recur within it."""
    places, piece = np.arange(len(codes)), text_of
    while len(places):
        _, which, times = np.unique((piece.astype(np.int64) << 32) | codes[places], return_inverse=True, return_counts=True)
        keep = times[which] > 1
        opens = np.diff(piece, prepend=-1) != 0
        number = np.cumsum(opens | ~keep)
        long_enough = keep & (np.bincount(number, keep)[number] >= least)
        if long_enough.all():
            break
        places, piece = places[long_enough], number[long_enough]
    return places, piece


def runs_of_words(text_of: np.ndarray, codes: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of at least `least` words and two periods, by start and period.

    `codes` has the words of all texts as numbers, `text_of` the text of each. No run crosses texts.
    """
    places, piece = recurring_pieces(text_of, codes, least)
    if not len(places):
        return (np.zeros(0, np.int64),) * 3
    # one symbol that nothing equals goes before each piece, and one to the end
    opens = np.flatnonzero(np.diff(piece, prepend=-1))
    words = np.arange(len(places)) + np.searchsorted(opens, np.arange(len(places)), "right")
    fixed = np.ones(len(places) + len(opens) + 1, bool)
    fixed[words] = False
    symbols, place = np.zeros(len(fixed), np.int64), np.zeros(len(fixed), np.int64)
    symbols[words], place[words] = np.unique(codes[places], return_inverse=True)[1], places
    top = symbols.max() + 1
    symbols[fixed] = top + np.arange(fixed.sum())
    extensions = CommonExtensions(symbols, int(np.diff(opens, append=len(places)).max()))
    found = []
    for ordered in (symbols, top - symbols):
        period = longest_lyndon(ordered, fixed)[words]
        after, before = extensions.forwards(words, words + period), extensions.backwards(words, words + period)
        length = before + period + after
        run = length >= np.maximum(least, 2 * period)
        found.append(np.stack([place[words[run] - before[run]], length[run], period[run]]))
    start, length, period = np.unique(np.concatenate(found, axis=1), axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(texts: list[bytes], least: int) -> Iterator[tuple[int, list[dict[str, int]], bytes]]:
    """Words, runs and kept words of each text."""
    split = [text.split() for text in texts]  # on space, tab, line feed, vertical tab, form feed, carriage return
    counts = np.fromiter(map(len, split), np.int64, len(split))
    codes = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    first = np.cumsum(counts) - counts
    start, length, period = runs_of_words(np.repeat(np.arange(len(split)), counts), codes, least)
    again = np.zeros(len(codes) + 1, np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, start + length, -1)
    kept = np.cumsum(again) == 0
    owner = np.searchsorted(first + counts, start, "right")
    bounds = np.searchsorted(owner, np.arange(len(split) + 1))
    for i, words in enumerate(split):
        mine = slice(bounds[i], bounds[i + 1])
        runs = [
            {"start": s, "length": n, "period": q}
            for s, n, q in zip((start[mine] - first[i]).tolist(), length[mine].tolist(), period[mine].tolist())
        ]
        yield len(words), runs, b" ".join(compress(words, kept[first[i] :].tolist()) if runs else words)


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of every text and the text without their repeats: doc_id, n_words, runs, collapsed_text.

    `runs` lists start (word number from 0), length and period in words, by start and period. In
    `collapsed_text` a run keeps its first period, and words are joined by one space. Words are what spaces,
    tabs and line ends separate. Null and empty texts have no words and an empty collapsed text; every row is
    treated by itself, so repeated rows give repeated results. A text is taken whole: one whose words all recur
    needs about 500 bytes of memory a word.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                words, runs, left = zip(*_collapse([t or b"" for t in texts.to_pylist()], least))
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)), pa.array(words, pa.int64()), pa.array(runs, _RUNS), pa.array(left, pa.binary())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    found = rows.mapInArrow(collapsed, f"doc_id long, n_words long, runs {RUNS}, collapsed binary")
    return found.select("doc_id", "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed_text"))
