"""The detector as a streaming query.

The transform is the batch one; on a stream the event-time profile adds a
watermark on the event timestamp.  In complete mode (the classic setup)
the watermark drops nothing and every window is kept and re-emitted; in
update and append modes it evicts closed windows and ignores late rows.
Streaming aggregation rejects ``count(DISTINCT ...)``.  Append mode chains
aggregates instead, so a hot address is spread by category; the other modes
allow one aggregate only and use ``size(collect_set(...))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.operators.detect import detections_from_features
from botwatch.operators.windows import paned_features, window_features


def detections_stream(events: DataFrame, profile: RuleProfile = STRUCTURED, arrival_col: str = "arrival_ts", mode: str = "complete") -> DataFrame:
    """Flagged (window, ip) rows of a streaming event DataFrame, to be written in output mode ``mode``."""
    wm = profile.watermark_s if profile.time_basis == "event" else None
    if mode == "append" and wm is not None and profile.slide_s <= profile.window_s:
        feats = paned_features(events, profile, watermark_s=wm)
    else:
        feats = window_features(events, profile, arrival_col=arrival_col, watermark_s=wm)
    return detections_from_features(feats, profile)


def trigger_of(profile: RuleProfile, run_once: bool) -> dict:
    """``availableNow`` to drain what has landed, else the profile's processing-time trigger."""
    if run_once:
        return {"availableNow": True}
    return {"processingTime": f"{profile.trigger_s or 60} seconds"}


def start(
    df: DataFrame,
    sink,
    checkpoint: str,
    mode: str = "complete",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` into a ``foreachBatch`` sink with a checkpoint (progress and state)."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a drain (``availableNow``) query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
