"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder that jobs use to cut lineage and stage data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    app: str = "loopcount",
    checkpoint_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> SparkSession:
    """A local session with the settings the library expects.

    The session time zone is pinned because readings are wall-clock
    ``timestamp_ntz`` values; AQE coalesces small shuffles and splits skewed
    partitions at run time.  The web UI stays off.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A setting of the session that holds for the length of the block."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system that every executor and
    the driver can reach.  Only in local mode, when neither the setting nor
    a context checkpoint folder exists, a fresh folder under the system
    temporary directory is taken; on a cluster a missing setting is an
    error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a shared folder every executor can reach; "
                    "jobs stage data and cut lineage there"
                )
            import tempfile

            root = tempfile.mkdtemp(prefix="loopcount-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    # the context adds a per-application sub-folder; staged data sits beside it
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
