"""Lenient parsing of landed JSON click lines.

Collectors land one JSON object per line, but many files are one JSON
array cut into lines (``[{...},`` ... ``{...}]``), some start with a
byte-order mark, numbers may arrive as quoted digits and keys in any
order.  The parser below accepts all of that with built-in expressions:
strip the framing, ``from_json`` every field as text, then cast digits.
A line that is not one JSON object gives null, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.functions.text import trim_ws

_FIELDS = ["ip", "unix_time", "type", "category_id"]
# Every field is read as text so quoted digits survive.
_TEXT_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in _FIELDS]))
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DIGITS = r"^-?[0-9]+$"
BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^" + BOM, "")


def unframe(c: Column | str) -> Column:
    """Strip a byte-order mark, outer white space, one leading ``[`` and one trailing ``,`` or ``]``."""
    s = trim_ws(without_bom(c))
    s = F.regexp_replace(s, r"^\[", "")
    s = F.regexp_replace(s, r"[,\]]$", "")
    return trim_ws(s)


def _digits(c: Column, to: str) -> Column:
    return F.when(c.rlike(_DIGITS), c.try_cast(to))


def parse_event_text(text: Column | str) -> Column:
    """Event struct ``(ip, unix_time, type, category_id)`` of one line, or null.

    ``ip`` and ``type`` are kept as written; ``unix_time`` and
    ``category_id`` accept numbers or quoted digits, anything else is null.
    For whole DataFrames prefer :func:`with_events`, which parses each line
    once however many fields are read.
    """
    s = unframe(text)
    j = _objects(s)
    return F.when(F.coalesce(_is_object(s, j), F.lit(False)), _typed(F.get(j, F.lit(0))))


def _objects(s: Column) -> Column:
    """The text's JSON objects and one more that holds the text's own hash.

    Spark ignores what follows the first complete value.  Inside an array
    all of the text must be JSON, and the closing object is only reached
    when the text does not end the array itself.
    """
    return F.from_json(F.concat(F.lit("["), s, F.lit(',{"ip":"'), F.hex(F.xxhash64(s)), F.lit('"}]')), _TEXT_SCHEMA, _STRICT)


def _is_object(s: Column, j: Column) -> Column:
    closed = F.get(j, F.lit(1))["ip"] == F.hex(F.xxhash64(s))
    return s.startswith("{") & s.endswith("}") & (F.size(j) == 2) & closed


def _typed(j: Column) -> Column:
    return F.struct(
        j["ip"].alias("ip"),
        _digits(j["unix_time"], "long").alias("unix_time"),
        j["type"].alias("type"),
        _digits(j["category_id"], "int").alias("category_id"),
    )


def with_events(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``parsed`` and the four event fields of ``text`` (null when none).

    The line is unframed, then parsed, then typed in three projections, so
    the JSON parser runs once per line (a single expression would repeat it
    for every field read from a conditional struct).
    """
    staged = df.select(*keep, unframe(text).alias("_s"))
    staged = staged.select(*keep, "_s", _objects(F.col("_s")).alias("_j"))
    ok = F.coalesce(_is_object(F.col("_s"), F.col("_j")), F.lit(False))
    typed = staged.select(*keep, ok.alias("parsed"), _typed(F.get("_j", F.lit(0))).alias("_e"))
    return typed.select(
        *keep,
        "parsed",
        *[F.when(F.col("parsed"), F.col("_e")[f]).alias(f) for f in _FIELDS],
    )


def is_blank(c: Column | str) -> Column:
    """True for an empty or white-space-only value (a byte-order mark aside)."""
    return F.length(trim_ws(without_bom(c))) == 0


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line with ``parsed`` and the four event fields (null when none).

    Keeps all other columns of ``lines``.  No line fails the job.
    """
    keep = [c for c in lines.columns if c != value]
    return with_events(lines, F.col(value), keep)


def rows_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, as a generator rather than a filter.

    A filter on a parsed column would be pushed below the projections that
    compute it (repeating the JSON parse inside the predicate) and below a
    repartition into the scan.  A generator output is never pushed down, so
    each line is parsed once.
    """
    keep = F.explode(F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(0))))
    return df.select("*", keep.alias("_keep")).drop("_keep")


def scan_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Only the lines that hold an event, as typed events."""
    return rows_where(parse_lines(lines, value), F.col("parsed")).drop("parsed")


def quarantine(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines that hold no event, kept as written, with ``reason``: ``empty`` or ``malformed``."""
    keep = lines.columns
    flagged = rows_where(with_events(lines, F.col(value), keep), ~F.col("parsed")).select(*keep)
    reason = F.when(is_blank(value), F.lit("empty")).otherwise(F.lit("malformed"))
    return flagged.withColumn("reason", reason)
