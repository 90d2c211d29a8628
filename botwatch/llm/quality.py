"""Quality rules: simple text statistics, and robust outliers among them per language and source.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import stored

_SPACE = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    ``cutoff`` is the squared Mahalanobis distance above which a text is an
    outlier, far in the tail of what normal data give in five dimensions.
    ``core`` is the share of a group's rows that the estimates rest on.  Groups
    of fewer than ``least_rows`` rows are judged by the estimates of all rows
    in such groups together.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    cutoff: float = 75.0
    core: float = 0.75
    steps: int = 3
    least_rows: int = 100


#: Transformed statistics, each with the least standard deviation that it is given.
FEATURES = {
    "x_length": ("ln(1 + n_words)", 0.5),
    "x_word": ("ln(1 + word_chars / n_words)", 0.05),
    "x_symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "x_lines": ("sqrt(n_dup_lines / n_words)", 0.05),
    "x_repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
}
#: Median of the squared distance for normal data in as many dimensions.
_MEDIAN = 4.351


def text_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and drop the text.

    Windows of three words are found twice by sorting their hashes, each with
    its place in the low bits, so a long text costs little more per word.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *(c for c in docs.columns if c != text),
        F.filter(F.split(body, _SPACE + "+"), lambda w: w != "").alias("w"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    rest = [c for c in split.columns if c not in ("w", "lines")]
    sized = split.select(
        *rest,
        F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("w"))).cast("int").alias("bits"),
        F.transform("w", lambda w: F.xxhash64(w)).alias("h"),
    )
    rest += ["n_words", "word_chars", "n_dup_lines"]
    windows = F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")
    first, second, third = (F.slice("h", at, windows) for at in (1, 2, 3))
    both = lambda a, b: F.xxhash64(a, b)
    hashed = F.zip_with(F.zip_with(first, second, both), third, both)
    packed = F.transform(hashed, lambda h, i: F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(i.cast("long")))
    keyed = sized.select(*rest, F.sort_array(packed).alias("keys"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")).alias("places"))
    # Neighbours in the sorted keys that differ in the place alone are one window found twice.
    same = lambda a, b: F.when(a.bitwiseXOR(b).between(F.lit(0), F.col("places") - 1), F.array(a, b))
    pairs = F.filter(F.zip_with("keys", F.slice("keys", F.lit(2), F.greatest(F.size("keys") - 1, F.lit(0))), same), lambda p: p.isNotNull())
    found = keyed.select(*rest, "places", F.flatten(pairs).alias("again"))
    at = F.array_distinct(F.transform("again", lambda k: k.bitwiseAND(F.col("places") - 1)))
    placed = found.select(*rest, F.sort_array(at).alias("at"))
    covered = F.transform("at", lambda p, i: F.least(F.coalesce(F.get("at", i + 1) - p, F.lit(3)), F.lit(3)))
    return placed.select(*rest, F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"))


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the row's group, by forward substitution."""
    names = list(FEATURES)
    joined = rows.join(estimates, "stratum")
    for i, x in enumerate(names):
        rest = sum((F.col(f"l_{i}_{j}") * F.col(f"z_{j}") for j in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"z_{i}", (F.col(x) - F.col(f"m_{i}") - rest) / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))), F.lit(0.0))
    return joined.select(*rows.columns, total.alias("distance"))


def _factors(moments: DataFrame) -> DataFrame:
    """Turn covariances ``c_i_j`` into the lower triangle ``l_i_j`` whose square they are."""
    size = len(FEATURES)
    for i, (_, least) in enumerate(FEATURES.values()):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + least * least) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    return moments.select("stratum", *(f"m_{i}" for i in range(size)), *(f"l_{i}_{j}" for i in range(size) for j in range(i + 1)))


def robust_estimates(rows: DataFrame, rules: Rules) -> DataFrame:
    """Minimum-covariance-determinant centre and spread of every stratum, one row each.

    The search starts from medians and quartiles.  Each step keeps the rows
    nearest to the centre and takes mean and covariance of those alone, which
    never enlarges the determinant.
    """
    names = list(FEATURES)
    quartiles = rows.groupBy("stratum").agg(*(F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(x) for x in names))
    start = quartiles.select(
        "stratum",
        *(F.col(x)[1].alias(f"m_{i}") for i, x in enumerate(names)),
        *(F.pow((F.col(x)[2] - F.col(x)[0]) / 1.349, 2).alias(f"c_{i}_{i}") for i, x in enumerate(names)),
        *(F.lit(0.0).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i)),
    )
    estimates = stored(_factors(start), "estimates")
    for _ in range(rules.steps):
        apart = stored(_distance(rows, estimates), "distances")
        limits = apart.groupBy("stratum").agg(F.percentile_approx("distance", rules.core).alias("limit"))
        moments = (
            apart.join(limits, "stratum")
            .where("distance <= limit")
            .groupBy("stratum")
            .agg(
                *(F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)),
                *(F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names[: i + 1])),
            )
        )
        estimates = stored(_factors(moments), "estimates")
    return estimates


def judge(
    docs: DataFrame, rules: Rules = Rules(), key: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Statistics and verdict for every document.

    Returns ``<key>, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance, kept``.  Texts with too few words or
    too many repeated ones fail at once.  Of the others, those far from the
    core of their language and source are rejected.  A null text has no words
    and fails; null languages and sources are groups of their own; repeated
    rows are judged each, and an empty table gives no rows.
    """
    stratum = F.to_json(F.struct(F.col(lang).alias("lang"), F.col(source).alias("source")))
    measured = text_statistics(docs.select(F.col(key).alias("key"), stratum.alias("stratum"), F.col(text).alias("text")), "text")
    failed = (F.col("n_words") < rules.least_words) | (100 * F.col("n_repeat_words") > rules.most_repeat_percent * F.col("n_words"))
    rows = stored(measured.withColumn("base_failed", failed), "statistics")
    passed = rows.where("not base_failed").withColumns({x: F.expr(formula) for x, (formula, _) in FEATURES.items()})
    small = passed.groupBy("stratum").count().where(F.col("count") < rules.least_rows).select("stratum", F.lit(True).alias("small"))
    passed = stored(
        passed.join(small, "stratum", "left").withColumn("stratum", F.when(F.col("small"), F.lit("few")).otherwise(F.col("stratum"))).drop("small"),
        "passed",
    )
    apart = stored(_distance(passed, robust_estimates(passed.select("stratum", *FEATURES), rules)), "distances")
    scale = apart.groupBy("stratum").agg((F.percentile_approx("distance", 0.5) / _MEDIAN).alias("scale"))
    verdict = apart.join(scale, "stratum").withColumn("distance", F.col("distance") / F.greatest("scale", F.lit(1.0)))
    columns = ["key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (
        verdict.select(*columns, "distance", (F.col("distance") <= rules.cutoff).alias("kept"))
        .union(rows.where("base_failed").select(*columns, F.lit(None).cast("double"), F.lit(False)))
        .withColumnRenamed("key", key)
    )
