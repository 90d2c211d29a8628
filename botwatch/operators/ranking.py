"""Ranks: within a partition key, and one global order without a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.session import work_root


def rank_within(df: DataFrame, partition_cols: list[str], order_cols: list[Column], name: str = "rank") -> DataFrame:
    """Position (1, 2, ... without gaps) of each row inside its partition key."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_within(df: DataFrame, partition_cols: list[str], order_cols: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` in their partition, with the rank.

    ``row_number() <= k`` lets Spark cut each partition to ``k`` rows
    before the shuffle (window group limit).
    """
    return rank_within(df, partition_cols, order_cols, name).where(F.col(name) <= k)


def global_rank(df: DataFrame, order_cols: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in one total order, without moving them to one task.

    ``row_number()`` over an unpartitioned window funnels every row through
    a single task.  Instead the rows are range-partitioned and sorted on the
    order, each row gets its position inside its partition, and a table of
    per-partition counts (one row per partition, so its size is bounded by
    the partition count) turns those into global positions.  The order must
    be total (no ties) for the result to be deterministic.
    """
    spark = df.sparkSession
    work_root(spark)  # checkpoint() below needs the shared folder
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    ranked = tagged.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_off") + local + 1).cast("int"))
    return ranked.drop("_part", "_mid", "_off")
