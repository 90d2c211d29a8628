"""Where jobs keep checkpoints, snapshots and landed files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a folder below ``spark.sql.warehouse.dir`` serves,
    which every executor sees as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/botwatch-work"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below :func:`work_root` for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that later steps don't repeat what led to it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
