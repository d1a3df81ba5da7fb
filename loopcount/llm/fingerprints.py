"""Document fingerprints from closed syncmers.

A stretch of bytes is an anchor if the least of its inner hashes stands at one of
its two ends.  That depends on the stretch alone, so the same passage has the same
anchors wherever it stands.  Short texts have anchors of shorter stretches besides,
so that a part of them has some too.  A fingerprint lists the anchors with their
positions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from .words import _BASE, _VALUES, CHUNK_BYTES, _powers, mix, text_bytes

#: Bytes of a stretch and of its inner hashes, and of the texts that have such anchors: fewer than so many.
SCALES = [(96, 8, 1 << 62), (24, 8, 512), (6, 3, 96)]
_ANCHOR = np.dtype([("position", ">u4"), ("hash", ">u4")])


def _found(sums: np.ndarray, back: np.ndarray, offsets: np.ndarray, number: int, stretch: int, inner: int, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of one scale begin, and their hashes, whose last two bits are its number."""
    n, span = len(sums) - 1, stretch - inner + 1
    if n < stretch:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = mix((sums[inner:] - sums[:-inner]) * back[: n - inner + 1])
    least, width = hashes, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: n - stretch + 1], least[span - width :][: n - stretch + 1])
    at = np.flatnonzero((least == hashes[: len(least)]) | (least == hashes[span - 1 :][: len(least)]))
    owner = np.searchsorted(offsets, at, side="right") - 1
    at = at[(at + stretch <= offsets[owner + 1]) & (np.diff(offsets)[owner] < below)]
    return at, mix((sums[at + stretch] - sums[at]) * back[at]) >> np.uint64(32) & ~np.uint64(3) | np.uint64(number)


def anchors(texts: pa.Array) -> list[bytes]:
    """Each text's anchors in order, 8 bytes each: position in bytes and hash.

    A text too short for a stretch, or without an anchor, has one anchor for the whole; an empty or null text none.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_BASE, n), dtype=np.uint64)])
    back = _powers(pow(_BASE, -1, 1 << 64), n + 1)
    at, hashes = (np.concatenate(x) for x in zip(*[_found(sums, back, offsets, k, *scale) for k, scale in enumerate(SCALES)], strict=True))
    order = np.argsort(at, kind="stable")
    at, hashes = at[order], hashes[order]
    bounds = np.searchsorted(at, offsets)
    found = np.empty(len(at), _ANCHOR)
    found["position"] = at - offsets[np.searchsorted(offsets, at, side="right") - 1]
    found["hash"] = hashes
    whole = mix((sums[offsets[1:]] - sums[offsets[:-1]]) * back[offsets[:-1]]) >> np.uint64(32) | np.uint64(3)
    raw, out = found.tobytes(), []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        short = b"" if offsets[i] == offsets[i + 1] else np.array([(0, whole[i])], _ANCHOR).tobytes()
        out.append(raw[8 * a : 8 * b] or short)
    return out


def likeness(a: bytes, b: bytes) -> float:
    """Share of the anchors of two fingerprints that match in hash and in order of place; 1 for equal ones.

    A common anchor counts if it is as far moved as the common one before or after it, or if it hasn't moved.
    Only scales that both have are compared.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = np.frombuffer(a, _ANCHOR), np.frombuffer(b, _ANCHOR)
    own, other = x["hash"] & 3, y["hash"] & 3
    x, y = x[np.isin(own, other)], y[np.isin(other, own)]
    if not len(x):
        return 0.0
    _, i, j = np.intersect1d(x["hash"], y["hash"], return_indices=True)
    order = np.argsort(i)
    moved = x["position"][i[order]].astype(np.int64) - y["position"][j[order]].astype(np.int64)
    same = np.zeros(len(moved) + 1, dtype=bool)
    same[1:-1] = moved[1:] == moved[:-1]
    kept = same[:-1] | same[1:] | (moved == 0)
    return min(1.0, 2.0 * int(kept.sum()) / (len(x) + len(y)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text as bytes; ``hex`` makes it a string.  Equal texts have equal ones, null is like empty."""

    @pandas_udf("binary")
    def found(texts: pd.Series) -> pd.Series:
        rows, out, start = texts.fillna("").tolist(), [], 0
        sizes = np.cumsum([len(x) for x in rows])
        while start < len(rows):
            stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + CHUNK_BYTES)))
            out += anchors(pa.array(rows[start:stop], pa.large_string()))
            start = stop
        return pd.Series(out, dtype=object)

    return found(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """``likeness`` of two fingerprint columns, from 0 to 1."""

    @pandas_udf("double")
    def found(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    return found(a, b)
