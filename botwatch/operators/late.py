"""Events that arrive far behind the event time already seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.timecols import valid_epoch


def late_events(events: DataFrame, delay_s: int = 300, arrival_col: str = "arrival_ts") -> DataFrame:
    """Rows whose event time is more than ``delay_s`` behind the greatest event
    time of rows that arrived strictly earlier, with that distance as ``lag_s``.

    What was seen by the end of a row's minute bounds what was seen before the
    row, so a table with one row per minute rules out nearly all rows.  Only for
    the few that are left is the exact figure put together: from earlier minutes,
    from earlier seconds of the minute, and from earlier arrivals of the second.
    For the last it is enough to know when each event time first arrived, which
    is one row per second of the log's time, however many requests it has.
    """
    rows = events.where(valid_epoch("unix_time")).select(
        "ip", "unix_time", "type", "category_id", arrival_col, F.unix_micros(arrival_col).alias("_us")
    )
    rows = rows.withColumn("_second", F.floor(F.col("_us") / 1_000_000)).withColumn("_minute", F.floor(F.col("_second") / 60))

    seconds = rows.groupBy("_minute", "_second").agg(F.max("unix_time").alias("_most"))
    over_minutes = Window.orderBy("_minute")
    minutes = seconds.groupBy("_minute").agg(F.max("_most").alias("_most")).select(
        "_minute",
        F.max("_most").over(over_minutes.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.max("_most").over(over_minutes.rowsBetween(Window.unboundedPreceding, 0)).alias("_bound"),
    )
    within = Window.partitionBy("_minute").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.withColumn("_sooner", F.max("_most").over(within)).drop("_most")

    candidates = rows.join(F.broadcast(minutes), "_minute").where(F.col("unix_time") < F.col("_bound") - delay_s).drop("_bound")
    marks = rows.groupBy(F.col("unix_time").alias("_mark")).agg(F.min("_us").alias("_us"))
    marks = marks.withColumn("_second", F.floor(F.col("_us") / 1_000_000))
    both = candidates.join(seconds, ["_minute", "_second"]).unionByName(marks, allowMissingColumns=True)
    before = Window.partitionBy("_second").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    seen = both.withColumn("_seen", F.greatest("_earlier", "_sooner", F.max("_mark").over(before)))
    late = seen.where(F.col("_mark").isNull() & (F.col("unix_time") < F.col("_seen") - delay_s))
    return late.select("ip", "unix_time", "type", "category_id", arrival_col, (F.col("_seen") - F.col("unix_time")).alias("lag_s"))
