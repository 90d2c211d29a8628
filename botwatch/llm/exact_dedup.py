"""Exact duplicates: a two-pass Bloom filter finds the few rows that need a shuffle at all."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.bloom import build_filter, filter_bits, passes
from botwatch.llm.tables import stored


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: the row that stays of its group of equal texts, and the group's size.

    Returns ``<key>, keep_id, group_size, kept, text_sha256``.  Of equal texts
    the row with the greatest key stays; of rows that repeat that key too, one.
    A null text equals an empty one.  A null key counts as less than any other.
    An empty table gives no rows, and other columns are never read.

    The first pass sets filter bits for every text's hash; the second lets a
    row through untouched when one of its bits was set only once.  Only rows
    whose hash may repeat are grouped, with partial sums before the shuffle.
    """
    hashed = stored(
        docs.select(
            F.col(key).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)).alias("sha"),
        ),
        "text-hashes",
    )
    bits = filter_bits(hashed.count())
    repeated = hashed.sparkSession.sparkContext.broadcast(
        build_filter(hashed.select(F.xxhash64("sha")), bits, repeated=True)
    )

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            again = passes(repeated.value, batch.column("hash").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "row", "sha")), pa.array(again)], ["id", "row", "sha", "again"]
            )

    kind = hashed.schema["id"].dataType.simpleString()
    marked = hashed.withColumn("hash", F.xxhash64("sha")).mapInArrow(
        checked, f"id {kind}, row long, sha binary, again boolean"
    )
    alone = marked.where("not again").select("id", "sha", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    candidates = marked.where("again")
    groups = candidates.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
    grouped = candidates.join(groups, "sha").select(
        "id", "sha", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept")
    )
    return alone.union(grouped).select(
        F.col("id").alias(key), "keep_id", "group_size", "kept", F.lower(F.hex("sha")).alias("text_sha256")
    )


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; keys must be distinct."""
    return docs.join(exact_copies(docs, key, text).where("not kept").select(key), key, "left_anti")
