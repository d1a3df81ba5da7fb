"""Partial results of a stream's batches, merged by level.

Every batch writes one run, a folder of its own, so a retried batch replaces just
its own rows.  When ``fanout`` runs of a level are complete, they are merged into
one of the next level.  A reader takes the widest runs that cover all batches: after
n batches at most ``fanout`` for each of log(n) levels.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..staging import discard, list_folders, rename_folder

_NAME = re.compile(r"batch(?:es)?=(\d+)(?:-(\d+))?$")


class BatchRuns:
    """The runs below ``path``; ``merge`` turns rows of several runs into those of one."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], fanout: int = 8):
        self.spark, self.path, self.schema, self.merge, self.fanout = spark, path.rstrip("/"), schema, merge, fanout
        self._made: set[str] = set()
        self._merged_away: list[str] = []

    def cover(self, first: int = 0, last: int | None = None) -> list[str]:
        """The widest runs that lie in the batches from ``first`` to ``last``."""
        found = []
        for name in list_folders(self.spark, self.path):
            if m := _NAME.fullmatch(name):
                a, b = int(m[1]), int(m[2] or m[1])
                if a >= first and (last is None or b <= last):
                    found.append((a, -b, name))
        chosen, end = [], -1
        for _, b, name in sorted(found):
            if -b > end:  # else it is part of the run before it
                chosen.append(name)
                end = -b
        return chosen

    def read(self, before: int | None = None) -> DataFrame:
        """The rows of all runs, or only of batches ``before`` one; several runs can have rows for the same key."""
        names = self.cover(last=None if before is None else before - 1)
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{name}" for name in names])

    def write(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of one batch; batches are numbered 0, 1, 2, ... without a gap."""
        for name in self._merged_away:  # the batch that merged them is committed by now
            discard(self.spark, f"{self.path}/{name}")
        self._merged_away.clear()
        name = f"batch={batch:012d}"
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        self._made.add(name)
        size = self.fanout
        while (batch + 1) % size == 0:
            first = batch + 1 - size
            merged = f"batches={first:012d}-{batch:012d}"
            parts = [p for p in self.cover(first, batch) if p != merged]
            if len(parts) > 1:
                draft = f"{self.path}/_draft-{merged}"
                self.merge(self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{p}" for p in parts])).write.mode("overwrite").parquet(draft)
                rename_folder(self.spark, draft, f"{self.path}/{merged}")
                self._made.add(merged)
                self._merged_away += [p for p in parts if p in self._made]
            size *= self.fanout
