"""Text forms: alert lines, event log lines, and parsing alerts back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def text_or_null(c: Column | str) -> Column:
    """Plain text of a value, ``'null'`` for a null."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def ratio_text(c: Column | str) -> Column:
    """Six decimals rounded half up (Java formatting), or ``Infinity`` / ``NaN``."""
    r = _col(c)
    return (
        F.when(r.isNull(), F.lit("null"))
        .when(F.isnan(r), F.lit("NaN"))
        .when(r == F.lit(float("inf")), F.lit("Infinity"))
        .when(r == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(F.format_string("%.6f", r))
    )


def alert_line(sep: str = ", ") -> Column:
    """``utime_start, utime_end, ip, cnt, uniqCnt, ratio`` joined by ``sep``."""
    parts = [
        text_or_null("utime_start"),
        text_or_null("utime_end"),
        text_or_null("ip"),
        text_or_null("cnt"),
        text_or_null("uniqCnt"),
        ratio_text("ratio"),
    ]
    return F.concat_ws(sep, *parts)


def event_line() -> Column:
    """Log form of an event: ``time, ip, ratio:<type>, categ_cnt:<category>``.

    The two labels are historical: they hold the request type and category.
    """
    return F.concat(
        text_or_null("unix_time"),
        F.lit(", "),
        text_or_null("ip"),
        F.lit(", ratio:"),
        text_or_null("type"),
        F.lit(", categ_cnt:"),
        text_or_null("category_id"),
    )


_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_alert(alert: Column | str) -> Column:
    """Parse an alert line into a struct, or null when the line is not valid.

    Six comma-separated fields, each trimmed: integer start, end, cnt and
    uniqCnt, a non-empty ip, and a decimal, ``Infinity`` or ``NaN`` ratio.
    Either separator form (``", "`` or ``","``) parses.
    """
    parts = F.split(_col(alert), ",", -1)
    f = [trim_ws(F.get(parts, i)) for i in range(6)]
    start, end, ip, cnt, uniq, ratio = f
    as_long = [x.try_cast("long") for x in (start, end, cnt)]
    uniq_int = uniq.try_cast("int")
    ratio_ok = ratio.rlike(_DEC) | ratio.isin("Infinity", "NaN")
    valid = (
        (F.size(parts) == 6)
        & start.rlike(_INT)
        & end.rlike(_INT)
        & cnt.rlike(_INT)
        & uniq.rlike(_INT)
        & ratio_ok
        & (F.length(ip) > 0)
        & as_long[0].isNotNull()
        & as_long[1].isNotNull()
        & as_long[2].isNotNull()
        & uniq_int.isNotNull()
    )
    value = F.struct(
        ip.alias("ip"),
        as_long[0].alias("utime_start"),
        as_long[1].alias("utime_end"),
        as_long[2].alias("cnt"),
        uniq_int.alias("uniqCnt"),
        ratio.try_cast("double").alias("ratio"),
    )
    return F.when(F.coalesce(valid, F.lit(False)), value)
