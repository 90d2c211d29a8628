"""The minute-by-minute detector as a streaming job that carries its state in tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.operators.minutes import OPEN_SCHEMA, Progress, advance, count_minutes, count_open, minute_maxima, minute_of
from botwatch.streaming.detector import trigger_of
from botwatch.streaming.store import BatchTables

COLUMNS = ["ip", "unix_time", "type", "category_id", "arrival_ts"]
RESULTS = ["alerts", "closed", "dropped"]


@dataclass
class _State:
    """Where the stream stands: counts still open, rows of the newest minute, and the clock before it."""

    open: DataFrame
    held: DataFrame
    latest: int | None


class MinuteDetector:
    """``foreachBatch`` function that detects bots minute by minute, however many minutes a micro-batch holds.

    Per micro-batch it writes, in one commit below ``root``:

    * ``alerts``: after every minute, the flagged groups that gained rows in it;
    * ``closed``: the flagged groups of every window, once, when the watermark closes it;
    * ``dropped``: rows that came too late for their window;
    * and the state it continues from: ``open`` counts, the ``clock``, and the
      ``held`` rows of the newest minute, of which more may still arrive.

    A repeated micro-batch finds its commit and changes nothing.  The state holds
    the windows that the watermark has not closed, not the whole log.
    """

    def __init__(self, root: str, profile: RuleProfile = STRUCTURED) -> None:
        self.tables = BatchTables(root)
        self.profile = profile

    def _state(self, spark: SparkSession) -> _State:
        clock = self.tables.read(spark, "clock")
        if clock is None:
            return _State(spark.createDataFrame([], OPEN_SCHEMA), None, None)
        return _State(self.tables.read(spark, "open"), self.tables.read(spark, "held"), clock.first()["latest"])

    def _after(self, rows: DataFrame, maxima: DataFrame, state: _State) -> tuple[DataFrame, int | None]:
        """The totals of some whole minutes, from which every result is made, and the greatest event time so far."""
        latest, count = maxima.agg(F.greatest(F.max("latest"), F.lit(state.latest).cast("long")), F.sum("rows")).first()
        return count_minutes(rows, maxima, state.open, state.latest, latest, self.profile, count or 0).persist(), latest

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.tables.is_committed(spark, batch_id):
            return
        # Streaming queries plan without adaptive execution, which only stateful operators need; there are none here.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        state, rows = self._state(spark), batch.select(*COLUMNS)
        if state.held is not None:
            rows = rows.union(state.held.select(*COLUMNS))
        rows = rows.withColumn("minute", minute_of("arrival_ts", self.profile))
        maxima = minute_maxima(rows).persist()  # one row per minute
        newest = F.lit(maxima.agg(F.max("minute")).first()[0])
        over = F.col("minute") < newest
        counts, latest = self._after(rows.where(over), maxima.where(over), state)
        progress = advance(counts, self.profile)
        try:
            kept = {
                "open": count_open(rows.where(over), maxima.where(over), state.open, state.latest, latest, self.profile),
                "held": rows.where(F.col("minute") == newest).select(*COLUMNS),
                "clock": spark.createDataFrame([(latest,)], "latest long"),
            }
            self.tables.commit(spark, batch_id, {name: getattr(progress, name) for name in RESULTS}, kept)
        finally:
            for table in (maxima, counts):
                table.unpersist()

    def results(self, spark: SparkSession) -> Progress | None:
        """Everything written so far, with the newest minute taken as over; None before the first micro-batch."""
        state = self._state(spark)
        if state.held is None:
            return None
        rows = state.held.withColumn("minute", minute_of("arrival_ts", self.profile))
        last = advance(self._after(rows, minute_maxima(rows), state)[0], self.profile)
        return replace(last, **{name: self.tables.read(spark, name).unionByName(getattr(last, name)) for name in RESULTS})


def start_minutes(
    events: DataFrame, root: str, profile: RuleProfile = STRUCTURED, run_once: bool = False
) -> tuple[StreamingQuery, MinuteDetector]:
    """Run :class:`MinuteDetector` over a stream of typed events; checkpoint and tables lie below ``root``."""
    detector = MinuteDetector(f"{root}/tables", profile)
    writer = events.writeStream.queryName("minutes").option("checkpointLocation", f"{root}/checkpoint").foreachBatch(detector)
    return writer.trigger(**trigger_of(profile, run_once)).start(), detector
