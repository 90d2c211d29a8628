"""Comma-separated click events: ``unix_time,category_id,ip,type,``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _field(parts: Column, i: int) -> Column:
    v = F.get(parts, i)
    return F.when(F.length(v) > 0, v)


def parse_csv_text(text: Column | str) -> Column:
    """Event struct of one CSV text, fields by position, trailing comma ignored.

    Empty fields are null; ``ip`` and ``type`` are kept as written (not
    trimmed); numbers that do not parse are null.
    """
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.regexp_replace(t, ",$", ""), ",", -1)
    return F.struct(
        _field(parts, 0).try_cast("long").alias("unix_time"),
        _field(parts, 1).try_cast("int").alias("category_id"),
        _field(parts, 2).alias("ip"),
        _field(parts, 3).alias("type"),
    )


def parse_csv_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One event row per text line: unix_time, category_id, ip, type."""
    ev = parse_csv_text(value)
    return lines.select(ev["unix_time"].alias("unix_time"), ev["category_id"].alias("category_id"), ev["ip"].alias("ip"), ev["type"].alias("type"))
