"""Fuzzy duplicate lines across a corpus: MinHash over character shingles, in DataFrame functions only."""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.graph import components
from botwatch.llm.tables import stored

#: Characters of a shingle; one begins at every character.
WIDTH = 5
#: Eleven bands of four minima: two lines with a similarity of 0.8 share one in 99.7 of 100 cases, with 0.9 nearly always.
BANDS, ROWS = 11, 4
#: Minima whose lowest bits go together into one number of a sketch, four bits each.
_NIBBLES = 15
#: Numbers of 64 bits in which a line marks its shingles.
MARKS = 16
#: Lines of its bucket that every line is compared with at first, besides the least one.
NEIGHBOURS = 4
#: Shingles hashed per row, so that a row's least value is taken before it meets the line's.
_STEP = 4
_LOW = 0xFFFFFFFF


def _characters(line: Column) -> Column:
    """Four bytes for every character, so that a shingle is found by its place."""
    return F.encode(line, "UTF-32")


def _last(characters: Column) -> Column:
    """Where the last shingle begins; a shorter line is one shingle."""
    return F.greatest((F.length(characters) / 4).cast("int") - WIDTH, F.lit(0))


def _shingle(characters: Column, at: Column) -> Column:
    return F.xxhash64(F.substring(characters, 4 * at + 1, F.lit(4 * WIDTH)))


def shingles(line: Column) -> Column:
    """Hashes of the different runs of ``WIDTH`` characters of a line; a shorter line is one run."""
    runs = F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{WIDTH}}}))"), F.lit(1))
    return F.array_distinct(F.transform(F.when(F.length(line) < WIDTH, F.array(line)).otherwise(runs), lambda run: F.xxhash64(run)))


def _lines(docs: DataFrame) -> DataFrame:
    """``id, at, line, code``: every line that has a word, with its place and hash."""
    return (
        docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("code", F.xxhash64("line"))
    )


def _hashed(texts: DataFrame) -> DataFrame:
    """``code, h0, h1, ...``: hashes of the shingles of ``code, line``, ``_STEP`` in a row, the last one perhaps repeated."""
    placed = texts.select("code", _characters(F.col("line")).alias("characters")).withColumn("last", _last(F.col("characters")))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), "last", F.lit(_STEP))).alias("at"))
    return placed.select(
        "code", *(_shingle(F.col("characters"), F.least(F.col("at") + k, "last")).bitwiseAND(F.lit(_LOW)).alias(f"h{k}") for k in range(_STEP))
    )


def _signatures(lines: DataFrame) -> DataFrame:
    """``code, sketch, buckets`` for every different line, with one bucket for each band.

    Every minimum has a hash function of its own: the shingle's hash times a
    random odd number, modulo 2**32.
    """
    factors = random.Random(5)
    hashed = _hashed(lines.select("code", "line").dropDuplicates(["code"]))
    least = []
    for i in range(BANDS * ROWS):
        factor = F.lit(factors.getrandbits(31) | 1)
        least.append(F.min(F.least(*((F.col(f"h{k}") * factor).bitwiseAND(F.lit(_LOW)) for k in range(_STEP)))).alias(f"m{i}"))
    parts = []
    for first in range(0, BANDS * ROWS, _NIBBLES):
        part = F.lit(0).cast("long")
        for k, i in enumerate(range(first, min(first + _NIBBLES, BANDS * ROWS))):
            part = part.bitwiseOR(F.shiftleft(F.shiftright(f"m{i}", 4).bitwiseAND(F.lit(15)), 4 * k))
        parts += [F.lit(f"s{len(parts) // 2}"), part]
    bands = [F.xxhash64(F.lit(b), *(f"m{b * ROWS + r}" for r in range(ROWS))) for b in range(BANDS)]
    return hashed.groupBy("code").agg(*least).select("code", F.named_struct(*parts).alias("sketch"), F.array(*bands).alias("buckets"))


def _promising(one: Column, two: Column, percent: int) -> Column:
    """Whether two sketches agree as often as similar lines' do, less five standard deviations."""
    minima = BANDS * ROWS
    agree = percent / 100 + (1 - percent / 100) / 16
    least = math.floor(minima * agree - 5 * math.sqrt(minima * agree * (1 - agree)))
    differing = F.lit(0)
    for k in range(math.ceil(minima / _NIBBLES)):
        unlike = one[f"s{k}"].bitwiseXOR(two[f"s{k}"])
        unlike = unlike.bitwiseOR(F.shiftrightunsigned(unlike, 1))
        unlike = unlike.bitwiseOR(F.shiftrightunsigned(unlike, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(unlike)
    return differing <= minima - least


def _marked(texts: DataFrame) -> DataFrame:
    """``code, places, marks``: how many shingles begin in a line, and one bit set for each in ``64 * MARKS``."""
    marks = []
    for word in range(MARKS):
        mark = F.lit(0).cast("long")
        for k in range(_STEP):
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(f"h{k}", 8).cast("int"))
            mark = mark.bitwiseOR(F.when(F.col(f"h{k}").bitwiseAND(F.lit(MARKS - 1)) == word, bit).otherwise(F.lit(0).cast("long")))
        marks.append(F.bit_or(mark).alias(f"b{word}"))
    marks = _hashed(texts).groupBy("code").agg(F.count("*").alias("rows"), *marks)
    return marks.select("code", (F.col("rows") * _STEP).alias("places"), F.struct(*(f"b{word}" for word in range(MARKS))).alias("marks"))


def _possible(one: Column, two: Column, places: Column, percent: int) -> Column:
    """False only for lines that surely share less than ``percent`` of their union.

    A bit that only one of them has set stands for a shingle that the other lacks.
    ``places`` is at least the number of shingles of both.
    """
    unlike = F.lit(0)
    for word in range(MARKS):
        unlike = unlike + F.bit_count(one[f"b{word}"].bitwiseXOR(two[f"b{word}"]))
    return (100 + percent) * unlike <= (100 - percent) * places


def _alike(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``code, other`` whose shingle sets share ``percent`` of their union."""
    pairs = stored(pairs.distinct(), "line-pairs")
    others = texts.select(F.col("code").alias("other"), F.col("line").alias("line2"))
    # a pair takes far more time than its few bytes suggest, so small tables are spread as well
    pairs = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "code", "other")
    both = pairs.join(texts.select("code", "line"), "code").join(others, "other")
    # exploded, so that the sets are made once and not again for every use
    sets = both.select("code", "other", F.explode(F.array(F.struct(shingles(F.col("line")).alias("a"), shingles(F.col("line2")).alias("b")))).alias("sets"))
    alike = (100 + percent) * F.size(F.array_intersect("sets.a", "sets.b")) >= percent * (F.size("sets.a") + F.size("sets.b"))
    return stored(sets.where(alike).select("code", "other"), "line-links")


def linked_members(lines: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """``code, other``: links that join all similar lines which share a bucket.

    First every line is compared with the least of its bucket and with the
    ``NEIGHBOURS`` lines before it, in order of their hashes.  Then lines of a
    bucket that are not in one group by now are compared with each other.  A
    large group of similar lines so costs a few comparisons per line, even
    where many of its pairs fall short, and no line leaves its bucket before
    it has met all others that it may join.  Pairs that can't be similar by
    their marked shingles are never made.
    """
    by_code = Window.partitionBy("bucket").orderBy("code")
    members = stored(
        signatures.select("code", F.explode("buckets").alias("bucket"))
        .select(
            "*",
            F.first("code").over(by_code).alias("hub"),
            F.lead("code").over(by_code).alias("after"),
            *(F.lag("code", k).over(by_code).alias(f"before{k}") for k in range(1, NEIGHBOURS + 1)),
        )
        .where("after IS NOT NULL OR before1 IS NOT NULL"),
        "line-members",
    )
    # sketches, texts and marks are larger than codes, so only lines that share a bucket are given theirs
    sketches = signatures.select("code", "sketch")
    texts = lines.select("code", "line").join(members.select("code").distinct(), "code", "left_semi").dropDuplicates(["code"])
    texts = stored(texts, "line-texts")
    marks = stored(_marked(texts), "line-marks")
    met = F.array_compact(F.array("hub", *(f"before{k}" for k in range(1, NEIGHBOURS + 1))))
    near = members.where("before1 IS NOT NULL").select("code", F.explode(met).alias("other")).where("code != other").distinct()
    near = near.join(sketches, "code").join(sketches.select(F.col("code").alias("other"), F.col("sketch").alias("sketch2")), "other")
    near = near.where(_promising(F.col("sketch"), F.col("sketch2"), percent))
    near = near.select("code", "other").join(marks, "code")
    near = near.join(marks.select(F.col("code").alias("other"), F.col("marks").alias("marks2"), F.col("places").alias("places2")), "other")
    near = near.where(_possible(F.col("marks"), F.col("marks2"), F.col("places") + F.col("places2"), percent))
    first = _alike(texts, near.select("code", "other"), percent)
    groups = components(first, "code", "other").withColumnRenamed("node", "code")
    grouped = members.select("bucket", "code").join(groups, "code", "left").withColumn("component", F.coalesce("component", "code"))
    sizes = grouped.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = sizes.groupBy("bucket").agg(F.max_by("component", "size").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    left = stored(grouped.join(mixed.select("bucket", "main"), "bucket").join(sketches, "code").join(marks, "code"), "line-members")
    a, b = left.where("component != main").alias("a"), left.alias("b")
    apart = (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component"))
    possible = _possible(F.col("a.marks"), F.col("b.marks"), F.col("a.places") + F.col("b.places"), percent)
    rest = a.join(b, apart & _promising(F.col("a.sketch"), F.col("b.sketch"), percent) & possible)
    return first.union(_alike(texts, rest.select(F.greatest("a.code", "b.code").alias("code"), F.least("a.code", "b.code").alias("other")), percent))


def similar_lines(lines: DataFrame, percent: int) -> DataFrame:
    """``code, other``: links between different lines whose shingle sets share ``percent`` of their union."""
    return linked_members(lines, stored(_signatures(lines), "line-signatures"), percent)


def without_repeated_lines(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one line kept of every group of equal or similar lines.

    Lines are similar when the sets of their character shingles share at least
    ``percent`` of their union; groups are everything reachable by links.  The
    line kept is the first of the group by key and place.  Adds ``n_lines`` and
    ``n_removed``, both counting lines with a word; lines without one stay.
    All rows stay, a text may become empty, and a null text stays null.  Keys
    must be distinct; an empty table gives no rows.  Columns that are already
    called ``n_lines`` or ``n_removed`` are replaced, all others stay.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    lines = _lines(source)
    groups = components(similar_lines(lines, percent), "code", "other").withColumnRenamed("node", "code")
    placed = stored(
        lines.select("id", "at", "code").join(groups, "code", "left").select("id", "at", F.coalesce("component", "code").alias("line_group")), "line-groups"
    )
    first = placed.groupBy("line_group").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("size")).where("size > 1")
    removed = (
        placed.join(first, "line_group")
        .where(F.struct("id", "at") != F.col("first"))
        .groupBy("id")
        .agg(F.collect_list("at").alias("gone"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.split(F.col(text), "\n").alias("lines"))
    joined = rows.join(removed, F.col("row")[key] == F.col("id"), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    whole = F.col("row")[text]
    kept = F.when(F.col("gone").isNull(), whole).otherwise(F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n"))
    counted = F.size(F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    return joined.select(
        *((kept if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.greatest(counted, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
