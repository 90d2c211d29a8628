"""Stored tables, one Parquet dataset per name below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` for batch queries.

    Catalyst prunes the columns a query does not use and pushes its
    filters into the Parquet scan, so callers just select what they need.
    ``partitions`` deals the rows out anew, for a small file that scans into
    one task but feeds costly per-row work.
    """
    table = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return table if partitions is None else table.repartition(partitions)


def click_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed click events: ip, unix_time, type, category_id, arrival_ts."""
    return read_table(spark, root, "click_events")


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table as a stream, each of its files once.

    The name is given as a pattern, which lets the source take a single file as
    well as a folder.
    """
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(read_table(spark, root, name).schema).parquet(path)
