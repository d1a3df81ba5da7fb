"""Words and word shingles of whole Arrow batches, as NumPy arrays.

A word is a maximal run of characters other than space and tab to carriage
return.  Those separators are single bytes in UTF-8, so whole batches are cut
on their byte buffers, without a Python object for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One random value per byte: for whole lines, for words, and for words with A-Z as a-z.
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_WORD_VALUES = np.where(_SPACE, np.uint64(0), _VALUES)
_LOWER_VALUES = _WORD_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _LOWER_VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (n + 1 values); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def chunks(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of several texts: text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray  # of each word, in bytes from the first text's start
    bounds: np.ndarray


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Cut and hash all words of the texts, by default with A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), starts, bounds)
    # a polynomial over the word's bytes, moved back to position 0 by the inverse power
    sums = np.add.reduceat((_LOWER_VALUES if lower else _WORD_VALUES)[data] * _powers(_BASE, len(data)), starts)
    back = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return Words(mix(sums * back[starts]), starts, bounds)


def lines_with_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lines (cut at line feeds) that hold a word, and the text of each."""
    data, offsets = text_bytes(texts)
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    begins = np.zeros(len(data), dtype=bool)
    begins[1:] = data[:-1] == 0x0A
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    values = np.where(data == 0x0A, np.uint64(0), _VALUES[data])
    sums = np.add.reduceat(values * _powers(_BASE, len(data)), starts) * _powers(pow(_BASE, -1, 1 << 64), len(data))[starts]
    filled = np.add.reduceat((~_SPACE[data]).astype(np.int64), starts) > 0
    return mix(sums[filled]), np.searchsorted(offsets, starts[filled], side="right") - 1


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the bounds of each text's runs.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    if bounds[-1] == 0:
        return np.zeros(0, np.uint64), bounds
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    total = length.astype(np.uint64)
    short = counts[(counts > 0) & (counts < size)].size > 0
    for k in range(size):
        word = padded[first + k]
        if short:
            word = np.where(k < length, word, np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), bounds


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and the bounds of each text's set."""
    hashes, bounds = windows_of(words_of(texts), size)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
