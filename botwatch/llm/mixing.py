"""Mix sources to target weights by repeating documents, in DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bernoulli seeds tried per source; the one whose draw lands nearest to the target is used.
SEEDS = 16


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source, source_size, target, rate`` from a table with one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them.  No target exceeds ``most`` times its source's
    size; what is over goes to the other sources by weight.  The sources that
    end at their limit are a prefix of the order by limit per weight, so
    running sums give the final level in one step.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.array(*(F.lit(float(w)) for w in weights))
    weighed = sizes.withColumn("weight", turn[((F.row_number().over(order) - 1) % len(weights)).cast("int")]).withColumn(
        "limit", F.col("source_size") * F.lit(float(most))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").cast("binary"))
    all_rows = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The level of the sources from here on.  It falls once one is open, so the greatest open level is the first.
    open_level = F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(all_rows)
    return (
        weighed.withColumn("level", level)
        .withColumn("level", open_level)
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .select("source", "source_size", "target", "rate")
    )


def _draw(key: str, seed: Column) -> Column:
    """A number in [0, 1) that depends on key and seed only."""
    return F.pmod(F.xxhash64(F.col(key), seed), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mixed_counts(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes every document.

    Returns ``<key>, size, source_size, target, copies, taken``.  A document
    comes ``floor(rate)`` times, plus once more with a probability of the
    remaining fraction, drawn from a hash of its key; reruns agree.  Per
    source, the hash seed is the one of sixteen whose draw lands nearest to
    the target.  A null text has size 0, a null source is a source of its own,
    rows that repeat a key are drawn alike, and an empty table gives no rows.
    """
    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rated = sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    whole = F.floor("rate")
    extra = lambda seed: (_draw("key", seed) < F.col("rate") - whole).cast("long")
    totals = rated.groupBy("source").agg(
        F.first("target").alias("goal"),
        *(F.sum(F.col("size") * (whole + extra(F.lit(s)))).alias(f"total_{s}") for s in range(SEEDS)),
    )
    misses = F.array(*(F.struct(F.abs(F.col(f"total_{s}") - F.col("goal")), F.lit(s).alias("seed")) for s in range(SEEDS)))
    seeds = totals.select(F.col("source").alias("name"), F.array_min(misses)["seed"].alias("seed"))
    return (
        rated.join(seeds, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("copies", whole + extra(F.col("seed")))
        .select(F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: every document as often as :func:`mixed_counts` says, all columns kept; keys must be distinct."""
    counts = mixed_counts(docs, key=key, **options).select(F.col(key).alias("__key"), F.col("copies").alias("__copies"))
    return (
        docs.join(counts, F.col(key).eqNullSafe(F.col("__key")))
        .where("__copies > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
