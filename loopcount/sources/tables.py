"""Sources.

Stored tables are Parquet folders read by name under a base directory.
Raw count files can also be scanned directly as text: the reader splits
them by size, so a large delivery is read by many tasks without any
shuffle; ``partitions`` asks for an explicit split count (a round-robin
repartition of the raw lines) only when the caller wants it, e.g. to
spread a single huge unsplittable file.  For stored lines the session setting
``loopcount.partitions`` asks for one in every query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORDINATE_SCHEMA = T.StructType(
    [
        T.StructField("site_no", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("site_no", T.StringType()),
        T.StructField("approach", T.StringType()),
        T.StructField("lane_no", T.IntegerType()),
        T.StructField("movement", T.StringType()),
        T.StructField("link_id", T.LongType()),
    ]
)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt over ``partitions`` tasks if a number is given; else as
    its files split (``spark.sql.files.maxPartitionBytes`` sets the size)."""
    return df.repartition(partitions) if partitions else df


def reading_lines(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Stored raw lines: ``line_id, file_name, line_no, received_at, value``."""
    partitions = partitions or int(spark.conf.get("loopcount.partitions", "0"))
    return spread(read_table(spark, base, "reading_lines"), partitions)


def site_points(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "site_points")


def lane_layouts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lane_layouts")


def detector_lanes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "detector_lanes")


def volume_features(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "volume_features")


def load_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "load_log")


def scan_readings(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Raw count files as lines in the stored-line layout.

    ``path`` holds text files, or a landing folder with the files of each
    delivery under ``received_at=<time>/file_name=<name>/``.  Without such
    folders, ``file_name`` is the file's own name and ``received_at`` the time
    it was last changed.  ``line_no`` is the line's place in its file, from 1,
    however the file is split for reading; ``line_id`` is unique but carries
    no order.  A line ends with LF, CR or CR LF.
    """
    raw = spark.read.text(path)
    name, received = F.col("_metadata.file_name"), F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    if "file_name" in raw.columns:  # read names as they are, not as numbers or dates
        raw = spark.read.schema("value string, received_at string, file_name string").text(path)
        name, received = F.col("file_name"), F.col("received_at").cast("timestamp_ntz")
    lines = raw.select(
        "value", name.alias("file_name"), received.alias("received_at"),
        F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    placed = numbered_lines(lines, ["_file"], ["_start"])
    placed = placed.select("line_id", "file_name", F.col("place").cast("int").alias("line_no"), "received_at", "value")
    return spread(placed, partitions)


#: Splits of files whose places (32 bytes each) are sent to every executor; more are joined by shuffling.
MOST_SENT = 4_000_000


def numbered_lines(lines: DataFrame, files: list[str], splits: list[str]) -> DataFrame:
    """``lines`` read from text, with their ``place`` from 1 within ``files``, whose parts are in the order of ``splits``.

    ``lines`` needs ``line_id`` by ``monotonically_increasing_id``.  Ids run on
    inside a split; what turns them into places is one small row per split, so
    no task numbers a whole file.  Lines whose files have no order among them
    (an empty ``files``) are numbered through.
    """
    found = lines.groupBy(*files, *splits).agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy(*files).orderBy(*splits)) - F.col("_lines")
    found = found.select(*files, *splits, (before - F.col("_first") + 1).alias("_shift"))
    size = int(str(lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    longest = int(lines.sparkSession.conf.get("spark.sql.files.maxPartitionBytes").removesuffix("b"))
    if len(lines.inputFiles()) + size // longest <= MOST_SENT:
        found = F.broadcast(found)
    placed = lines.join(found, [*files, *splits], "left")
    return placed.withColumn("place", F.col("line_id") + F.col("_shift")).drop("_shift")


def scan_site_layouts(spark: SparkSession, path: str) -> DataFrame:
    """Headerless, fully quoted five-column lane-layout CSV files (site,
    approach, lane number, movement, road link)."""
    return spark.read.schema(LAYOUT_SCHEMA).option("header", "false").csv(path)


def scan_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``site_no, lon, lat`` CSV files: a site dictionary with
    coordinates only."""
    return spark.read.schema(COORDINATE_SCHEMA).option("header", "false").csv(path)
