"""Landing folders: where collectors drop click files for the streaming jobs.

``land_lines`` writes a table of lines back out as text files, one folder
per original file name, lines in order; ``read_landed_lines`` reads such a
folder and restores each line's file name and 1-based line number;
``number_lines`` does so for a micro-batch.  ``land_events`` drops typed events as Parquet files.  These
let a stored day of traffic be replayed through the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botwatch.config import CLICK_SCHEMA


def land_lines(lines: DataFrame, landing_dir: str) -> None:
    """Append each file's lines, in line order, as one text file under ``landing_dir``.

    All lines of a file go to one task (hash on the file name) and are
    sorted there, so the file is written whole and in order.
    """
    out = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    out.select("file_name", "value").write.mode("append").partitionBy("file_name").text(landing_dir)


def read_landed_parts(spark: SparkSession, landing_dir: str, stream: bool = True) -> DataFrame:
    """Lines of landed files with the part of the file they were read from: path, part, file_name, value."""
    reader = spark.readStream if stream else spark.read
    files = reader.schema("value string, file_name string").text(landing_dir, lineSep="\n")
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), "file_name", "value")


def number_lines(parts: DataFrame) -> DataFrame:
    """Exact 1-based line numbers for :func:`read_landed_parts`: file_name, line_no, value.

    Takes a stored folder or one micro-batch.  Spark reads a large file in
    parts, each in order by one task.  A line's number is its place in its part
    plus the lines of all earlier parts of the file, so only one row per
    part is shuffled and no file has to fit into memory.
    """
    placed = parts.withColumn("place", F.monotonically_increasing_id())
    counts = placed.groupBy("path", "part").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("path", "part", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(starts, ["path", "part"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Lines of a folder of landed files with their position: file_name, line_no, value."""
    return number_lines(read_landed_parts(spark, landing_dir, stream=False))


def read_landed_text(spark: SparkSession, landing_dir: str, stream: bool = True) -> DataFrame:
    """Plain line stream of landed files (no positions): ``value``."""
    reader = spark.readStream if stream else spark.read
    return reader.schema("value string, file_name string").text(landing_dir).select("value")


def land_events(events: DataFrame, landing_dir: str) -> None:
    """Append typed events as Parquet files under ``landing_dir``."""
    events.write.mode("append").parquet(landing_dir)


def read_landed_events(spark: SparkSession, landing_dir: str, schema=None, stream: bool = True) -> DataFrame:
    """Typed events from ``landing_dir`` with a fixed schema (never inferred)."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema or CLICK_SCHEMA).parquet(landing_dir)
