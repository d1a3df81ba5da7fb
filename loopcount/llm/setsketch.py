"""SetSketch registers of shingle sets, and the likelihood of two sets' overlap.

Each element of a set has one exponentially distributed value per register.  A
register keeps the least value of the set on a logarithmic scale, truncated to
16 bits, so that registers of a union are the larger registers of its parts
(they merge), and two sets share a register with a chance close to their
Jaccard similarity (they are locality-sensitive).
"""

from __future__ import annotations

import numpy as np

from .words import mix

BASE = 1.001
RATE = 20.0
TOP = 65_535
_STEP = 0x9E3779B97F4A7C15
_TWICE = 0xD1B54A32D192ED03


def registers(hashes: np.ndarray, bounds: np.ndarray, m: int) -> np.ndarray:
    """The ``m`` registers of each set (rows); an empty set's are 0.

    An element's values over all registers are the first arrivals of one Poisson
    process whose arrivals each pick a register at random.  Arrivals are made in
    order of time and only up to the time by which all registers of a set have
    surely seen one, so the work for a set hardly depends on its size.
    """
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    least = np.full(n * m, np.inf)
    until = np.zeros(n)
    todo = np.flatnonzero(sizes > 0)
    while len(todo):
        since = until.copy()
        until[todo] += (np.log(m) + 3) / sizes[todo]
        owner = np.repeat(todo, sizes[todo])
        element = hashes[np.repeat(bounds[todo] - np.concatenate([[0], np.cumsum(sizes[todo])[:-1]]), sizes[todo]) + np.arange(len(owner))]
        time, arrival = np.zeros(len(owner)), 0
        while len(owner):
            arrival += 1
            drawn = mix(element + np.uint64(arrival * _STEP % (1 << 64)))
            time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / m
            stay = time <= until[owner]
            owner, element, time, drawn = owner[stay], element[stay], time[stay], drawn[stay]
            new = time > since[owner]
            slot = (mix(drawn ^ np.uint64(_TWICE)) % np.uint64(m)).astype(np.int64)
            np.minimum.at(least, (owner * m + slot)[new], time[new])
        todo = todo[np.isinf(least.reshape(n, m)[todo]).any(axis=1)]
    with np.errstate(divide="ignore"):
        levels = np.floor(1 - np.log(least / RATE) / np.log(BASE))
    return np.clip(levels, 0, TOP).astype(np.uint16).reshape(n, m)


def likely_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float, doubt: float = 12.5) -> np.ndarray:
    """Whether the registers of two sets (rows of ``a`` and ``b``) allow a similarity of ``least``.

    How many registers are larger in ``a``, larger in ``b`` and equal has, for
    known set sizes, a likelihood that depends on the similarity alone.  A pair
    is ruled out only where the best similarity is below ``least`` and the
    likelihood there exceeds that at ``least`` by over ``doubt`` (as logarithm;
    12.5 is five standard deviations).
    """
    up, down = (a > b).sum(axis=1), (a < b).sum(axis=1)
    counts = np.stack([up, down, a.shape[1] - up - down])
    u = size_a / (size_a + size_b)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = u - (1 - u) * j, (1 - u) - u * j
        chance = [-np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (more, less)]
        chance = np.clip(np.stack([*chance, 1 - chance[0] - chance[1]]), 1e-9, 1)
        return (counts * np.log(chance)).sum(axis=0)

    most = np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    steps = np.linspace(0, 1, 65)[:, None] * most
    each = np.stack([likelihood(j) for j in steps])
    best = steps[each.argmax(axis=0), np.arange(len(u))]
    return (most >= least) & ((best >= least) | (each.max(axis=0) - likelihood(np.full(len(u), least)) <= doubt))
