"""Click-to-view ratio and exact distinct counts.

Both work on aggregated counters (the fast path the detector uses) and on
collected arrays (the array form SQL users call by name).  Everything is a
built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_label(type_col: Column | str, label: str) -> Column:
    """``type`` equals ``label`` ignoring case (not trimmed); null is false."""
    if not label:
        raise ValueError("label must be non-empty")
    return F.coalesce(F.lower(_col(type_col)) == F.lower(F.lit(label)), F.lit(False))


def safe_ratio(n1: Column | str, n2: Column | str) -> Column:
    """IEEE ``n1 / n2``: Infinity when ``n2 = 0 < n1``, NaN when both are 0.

    Plain division raises on a zero divisor under ANSI mode and
    ``try_divide`` gives null, which would hide clicks without views.
    """
    n1, n2 = _col(n1), _col(n2)
    return (
        F.when(n2 > 0, n1.cast("double") / n2.cast("double"))
        .when(n1 > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("nan")))
    )


def array_label_ratio(arr: Column | str, label1: str = "click", label2: str = "view") -> Column:
    """Ratio of elements equal to ``label1`` over those equal to ``label2``.

    Case is ignored; other and null elements are skipped.  A null array
    gives -1.0.
    """
    if not label1 or not label2:
        raise ValueError("labels must be non-empty")
    a = _col(arr)
    n1 = F.size(F.filter(a, lambda x: F.lower(x) == F.lower(F.lit(label1))))
    n2 = F.size(F.filter(a, lambda x: F.lower(x) == F.lower(F.lit(label2))))
    return F.when(a.isNull(), F.lit(-1.0)).otherwise(safe_ratio(n1, n2))


def array_distinct_count(arr: Column | str) -> Column:
    """Exact number of distinct elements; a null element counts once; 0 for a null array."""
    return F.coalesce(F.size(F.array_distinct(_col(arr))), F.lit(0)).cast("int")


# SQL bodies of the two functions registered for SQL users.  The labels are
# fixed when the function is made; ``register_sql_functions`` takes them.
_RATIO_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(types ARRAY<STRING>) RETURNS DOUBLE
RETURN CASE
  WHEN types IS NULL THEN -1.0D
  WHEN size(filter(types, x -> lower(x) = lower('{l2}'))) > 0
    THEN CAST(size(filter(types, x -> lower(x) = lower('{l1}'))) AS DOUBLE)
         / CAST(size(filter(types, x -> lower(x) = lower('{l2}'))) AS DOUBLE)
  WHEN size(filter(types, x -> lower(x) = lower('{l1}'))) > 0 THEN CAST('Infinity' AS DOUBLE)
  ELSE CAST('NaN' AS DOUBLE)
END
"""

_DISTINCT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(items ARRAY<INT>) RETURNS INT
RETURN CAST(coalesce(size(array_distinct(items)), 0) AS INT)
"""


def register_sql_functions(
    spark: SparkSession,
    ratio_name: str = "getDevided",
    count_name: str = "getUniqCount",
    click_label: str = "click",
    view_label: str = "view",
) -> None:
    """Make the ratio and distinct-count functions callable by name in SQL.

    They are SQL functions, not Python UDFs, so Catalyst inlines them and
    they run in the JVM like any built-in.
    """
    for label in (click_label, view_label):
        if not label or "'" in label:
            raise ValueError(f"bad label {label!r}")
    spark.sql(_RATIO_SQL.format(name=ratio_name, l1=click_label, l2=view_label))
    spark.sql(_DISTINCT_SQL.format(name=count_name))
