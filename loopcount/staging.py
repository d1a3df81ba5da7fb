"""Staged copies: results written to the shared checkpoint folder and read again.

A staged result is computed once however many steps use it, and a lost executor
costs a re-read.  Jobs remove what they staged when they end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .session import scratch_path


@dataclass
class Staged:
    path: str
    rows: int


def stage(df: DataFrame, name: str) -> Staged:
    """Write ``df`` under the checkpoint folder and count its rows in the same pass."""
    path = scratch_path(df.sparkSession, name)
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return Staged(path, int(obs.get["rows"]))


def staged_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a staged copy that stays, for results that are evaluated later."""
    return df.sparkSession.read.schema(df.schema).parquet(stage(df, name).path)


def _at(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder, in any store that Spark can reach."""
    at, store = _at(spark, path)
    store.mkdirs(at)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it doesn't exist."""
    at, store = _at(spark, path)
    return [f.getPath().getName() for f in store.listStatus(at) if f.isDirectory()] if store.exists(at) else []


def rename_folder(spark: SparkSession, path: str, new: str) -> None:
    """Give a folder that the caller made another path, in one step where the store can."""
    at, store = _at(spark, path)
    if not store.rename(at, _at(spark, new)[0]):
        raise OSError(f"{path} can't be renamed to {new}")


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run (never one that it was given)."""
    at, store = _at(spark, path)
    store.delete(at, True)


@contextmanager
def staged_rows(df: DataFrame, name: str) -> Iterator[tuple[DataFrame, int]]:
    """``df`` read back from a staged copy, and its number of rows; the copy goes at the end of the block."""
    spark, copy = df.sparkSession, stage(df, name)
    try:
        yield spark.read.schema(df.schema).parquet(copy.path), copy.rows
    finally:
        discard(spark, copy.path)
