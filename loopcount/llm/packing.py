"""Packing documents into token sequences of fixed length with little left empty.

Documents become pieces of at most one sequence.  Full pieces are sequences of
their own; the others are dealt at random into groups of bounded size, and each
group is packed by itself: best fit first, then a local search that swaps one
piece for one or two smaller ones, or moves it, from the emptiest sequence into
fuller ones, until it is empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import staged
from .tokens import tokens
from .words import chunks

END = 2
#: Pieces packed together; more of them gain nothing.
GROUP = 20_000
#: The search ends after so many sequences in a row that it can't empty.
PATIENCE = 25


def pieces(docs: DataFrame, ranks: str, length: int = 1024, with_ids: bool = False) -> DataFrame:
    """The token pieces of every row: ``doc_id, piece, start, length, ids_crc32``.

    A document's ids are those of its text (null: none) and an end mark.  Only
    longer documents are cut, into full pieces but for the first.  ``with_ids``
    adds ``ids``, the piece's ids as little-endian 32-bit numbers.  ``ranks`` is
    the vocabulary's rank file, readable on every executor.
    """

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens(ranks)
        for batch in found:
            for part in chunks(batch):
                ids, bounds = encoder.ids(part.column("text"))
                sizes = np.diff(bounds) + 1
                count = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = sizes - length * (count - 1)
                stop = first[row] + piece * length
                start = np.where(piece == 0, 0, stop - length)
                ended = np.insert(ids, bounds[1:], END).astype("<u4")
                base = (bounds[:-1] + np.arange(len(sizes)))[row]
                raw = [ended[a:b].tobytes() for a, b in zip(base + start, base + stop, strict=True)]
                columns = {"doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(start),
                           "length": pa.array(stop - start), "ids_crc32": pa.array(list(map(zlib.crc32, raw)), pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(raw, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def _best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin for each size, largest first, and the room left in each bin."""
    bin_of, free = np.zeros(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(room + 1)]
    filled = 0  # bit r: some bin has room r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fits := filled >> size:
            left = size + (fits & -fits).bit_length() - 1
            place = by_room[left].pop()
            if not by_room[left]:
                filled ^= 1 << left
        else:
            left, place = room, len(free)
            free.append(room)
        left -= size
        free[place] = left
        bin_of[item] = place
        by_room[left].append(place)
        filled |= 1 << left
    return bin_of, np.array(free, np.int64)


def _empty_bins(sizes: np.ndarray, bin_of: np.ndarray, free: np.ndarray, room: int) -> None:
    """Empty the least filled bins into the others, in place; every step makes a fuller bin fuller."""
    failed, needed = 0, -(-int(sizes.sum()) // room)
    given_up = free == room
    while failed < PATIENCE and (free < room).sum() > needed and not given_up.all():
        victim = int(np.where(given_up, -1, free).argmax())
        while free[victim] < room:
            own = np.flatnonzero(bin_of == victim)
            others = (bin_of != victim) & (free[bin_of] > 0) & (free[bin_of] <= free[victim])
            step = None
            for item in own[np.argsort(-sizes[own])]:
                fits = np.flatnonzero((free >= sizes[item]) & (free < room) & (np.arange(len(free)) != victim))
                if len(fits):
                    step = (item, fits[free[fits].argmin()], [])
                    break
                gain = sizes[item] - sizes
                swap = np.flatnonzero(others & (gain > 0) & (gain <= free[bin_of]))
                if len(swap):
                    best = swap[gain[swap].argmax()]
                    step = (item, bin_of[best], [best])
                    break
            if step is None:  # two neighbours of one bin for one piece
                order = np.flatnonzero(others)
                order = order[np.argsort(bin_of[order], kind="stable")]
                a, b = order[:-1], order[1:]
                same = bin_of[a] == bin_of[b]
                a, b = a[same], b[same]
                for item in own:
                    gain = sizes[item] - sizes[a] - sizes[b]
                    if len(swap := np.flatnonzero((gain > 0) & (gain <= free[bin_of[a]]))):
                        best = swap[gain[swap].argmax()]
                        step = (item, bin_of[a[best]], [a[best], b[best]])
                        break
            if step is None:
                break
            item, place, back = step
            gain = sizes[item] - sizes[back].sum() if back else sizes[item]
            bin_of[item], bin_of[back] = place, victim
            free[place] -= gain
            free[victim] += gain
        failed = 0 if free[victim] == room else failed + 1
        given_up[victim] = True


def packed_bins(sizes: np.ndarray, room: int) -> np.ndarray:
    """A bin for each size so that no bin holds more than ``room``, in few bins."""
    bin_of, free = _best_fit(sizes, room)
    _empty_bins(sizes, bin_of, free, room)
    return bin_of


def pack(docs: DataFrame, ranks: str | None = None, length: int = 1024, with_ids: bool = False) -> DataFrame:
    """``pieces`` of all ``docs`` with the ``sequence_id`` and ``offset`` of each.

    The pieces of a sequence follow each other without gaps from offset 0 and
    are at most ``length`` tokens.  Rows with equal or null ``doc_id`` are packed
    like others.  ``ranks`` defaults to the 50k byte-level vocabulary in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = staged(pieces(docs, ranks, length, with_ids), "pieces")
    whole = cut.filter(F.col("length") == length)
    whole = whole.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = cut.filter(F.col("length") < length)
    groups = -(-rest.count() // GROUP) or 1

    def fill(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sizes = table.column("length").to_numpy()
        bin_of = packed_bins(sizes, length)
        order = np.argsort(bin_of, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.concatenate([[True], np.diff(bin_of[order]) > 0])
        offset = np.empty(len(sizes), np.int64)
        offset[order] = before - np.repeat(before[first], np.diff(np.append(np.flatnonzero(first), len(order))))
        number = table.column("packed_in").to_numpy() * (1 << 32) + bin_of
        return table.drop_columns(["packed_in"]).append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{c}` {t}" for c, t in cut.dtypes) + ", sequence_id long, offset long"
    dealt = rest.withColumn("packed_in", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).cast("long"))
    return whole.unionByName(dealt.groupBy("packed_in").applyInArrow(fill, schema))
