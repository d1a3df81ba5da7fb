"""Byte-level BPE token ids of whole Arrow batches.

Texts are cut into the pieces of the vocabulary's split pattern on arrays of
code points, and each distinct piece is encoded once.  The ids are those that
encoding each text by itself gives.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

from .words import _BASE, _powers, mix, text_bytes

#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: White space of the pattern.
_SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: The vocabulary's special token, which is one piece wherever its text stands, and its id.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
#: Pieces remembered at most; the memory starts anew beyond that.
REMEMBERED = 300_000


@cache
def _kinds() -> np.ndarray:
    first = {"L": _LETTER, "N": _NUMBER}
    kinds = np.fromiter((first.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    kinds[_SPACES] = _SPACE
    return kinds


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where each piece of the pattern begins in the code points of texts laid end to end."""
    n = len(points)
    kind = np.append(_kinds()[points], np.uint8(_OTHER))
    first = np.zeros(n + 1, dtype=bool)
    first[text_starts] = True
    first[n] = True
    start = first.copy()
    start[1:n] |= kind[1:n] != kind[: n - 1]
    # before other characters, white space leaves its last one: a blank joins them, others stand alone
    after = np.flatnonzero(start[1:n] & ~first[1:n] & (kind[1:n] != _SPACE) & (kind[: n - 1] == _SPACE)) + 1
    start[after - 1] = True
    start[after[points[after - 1] == 0x20]] = False
    # 's 't 'm 'd 're 've 'll end after their letters
    quote = np.flatnonzero((points == 0x27) & start[:n])
    padded = np.concatenate([points, np.zeros(3, points.dtype)])
    one, two = padded[quote + 1], padded[quote + 2]
    inside = ~first[np.minimum(quote + 1, n)]
    single = inside & np.isin(one, [ord(c) for c in "stmd"])
    double = inside & ~first[np.minimum(quote + 2, n)] & np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    for found, length in ((quote[single], 1), (quote[double & ~single], 2)):
        start[found + 1] = False
        following = found + 1 + length
        start[following[kind[following] == _LETTER]] = True
    return np.flatnonzero(start[:n])


class Tokens:
    """Encoder for the vocabulary in a rank file of base64 tokens and their ids."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._values = mix(np.arange(1, 0x110001, dtype=np.uint64))
        self._known: dict[int, list[int]] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's begin (n + 1 values)."""
        data, offsets = text_bytes(texts)
        text = data.tobytes().decode("utf-8")
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        if len(points) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        special = np.array([m.start() for m in re.finditer(re.escape(SPECIAL), text)], np.int64)
        special = special[np.searchsorted(ends, special, side="right") == np.searchsorted(ends, special + len(SPECIAL) - 1, side="right")]
        starts = piece_starts(points, np.concatenate([ends[:-1], special, special + len(SPECIAL)]))
        if len(special):
            inside = special[:, None] + np.arange(1, len(SPECIAL))
            starts = np.setdiff1d(starts, inside.ravel(), assume_unique=True)
        hashes = np.add.reduceat(self._values[points] * _powers(_BASE, len(points)), starts)
        hashes = hashes * _powers(pow(_BASE, -1, 1 << 64), len(points))[starts]
        distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        stops = np.append(starts[1:], len(points))
        found = list(map(self._known.get, distinct.tolist()))
        for k in [k for k, ids in enumerate(found) if ids is None]:
            piece = text[starts[where[k]] : stops[where[k]]]
            found[k] = self._known[int(distinct[k])] = [SPECIAL_ID] if piece == SPECIAL else self._encode(piece)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        each = sizes[which]
        done = np.concatenate([[0], np.cumsum(each)])
        place = np.repeat((np.cumsum(sizes) - sizes)[which] - done[:-1], each) + np.arange(done[-1])
        return flat[place], done[np.searchsorted(starts, ends)]


@cache
def tokens(path: str) -> Tokens:
    """The encoder of a rank file, made once per Python process."""
    return Tokens(path)
