"""Vectorised word hashing for a batch of texts.

A batch is laid out as one UTF-8 buffer, so finding words and hashing word sequences are a few
numpy passes over bytes instead of Python work for each word. Words are maximal runs of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return, taken unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (an invertible finaliser), differently for each seed."""
    h = h + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch of texts, in order."""

    data: np.ndarray  #: UTF-8 bytes of all texts, one after the other
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word; one more entry than texts
    hash: np.ndarray  #: 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def sequence_hash(self, at: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
        """Hash of the `length` words from each word index in `at`."""
        h = np.zeros(len(at), np.uint64)
        for k in range(length):
            h = h * _WORD_BASE + self.hash[at + k]
        return mix(h, seed)


def words_of(texts: pa.Array) -> Words:
    """Split and hash the words of a string array; null texts have none."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = bounds[1:-1][bounds[1:-1] < len(data)]
    opens[cuts] = inside[cuts]
    start = np.flatnonzero(opens)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    cuts = cuts[cuts > 0] - 1
    closes[cuts] = inside[cuts]
    end = np.flatnonzero(closes) + 1
    size = end - start
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    powers = np.cumprod(np.full(size.max(), _BYTE_BASE), dtype=np.uint64)
    letters = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[offset]
    hashes = mix(np.add.reduceat(letters, np.cumsum(size) - size))
    return Words(data, start, end, np.searchsorted(start, bounds), hashes)


def slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string array into pieces of bounded size (a longer text is a piece of its own)."""
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0)).cumsum()
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield at, texts.slice(at, to - at)
        at = to
