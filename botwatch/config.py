"""Event schemas and detector settings."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Typed click event: the four fields every source is decoded into.
CLICK_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("unix_time", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
    ]
)

# Greatest epoch second that maps to a timestamp (9999-12-31 23:59:59 UTC).
# Event times outside 0..MAX_EPOCH_SECONDS are treated as missing.
MAX_EPOCH_SECONDS = 253402300799


@dataclass(frozen=True)
class RuleProfile:
    """Settings of one bot detector.

    A (window, ip) group is flagged when ``cnt > threshold_count``,
    ``uniqCnt > threshold_categories`` and ``ratio > threshold_ratio``,
    all three strictly.  ``ratio`` is clicks over views; clicks without
    views give Infinity, which passes; no clicks and no views give NaN,
    which passes only when ``nan_passes``.
    """

    name: str = "structured"
    time_basis: str = "event"  # "event" (unix_time) or "arrival" (arrival clock)
    threshold_count: int = 59
    threshold_categories: int = 15
    threshold_ratio: float = 2.5
    window_s: int = 120
    slide_s: int = 60
    watermark_s: int | None = 300
    trigger_s: int | None = 60
    ttl_s: int | None = 90
    nan_passes: bool = True
    click_label: str = "click"
    view_label: str = "view"
    separator: str = ", "

    def __post_init__(self) -> None:
        if self.time_basis not in ("event", "arrival"):
            raise ValueError(f"time_basis must be 'event' or 'arrival', not {self.time_basis!r}")
        if not self.click_label or not self.view_label:
            raise ValueError("ratio labels must be non-empty")
        if self.slide_s <= 0 or self.window_s <= 0:
            raise ValueError("slide_s and window_s must be positive")

    def with_(self, **changes) -> "RuleProfile":
        """A copy with some settings changed."""
        return replace(self, **changes)


# Event-time detector of the structured streaming jobs.
STRUCTURED = RuleProfile()
# Arrival-time detector of the windowed Kafka jobs: one request less, NaN fails,
# alert fields joined by a bare comma.
DSTREAM = RuleProfile(
    name="dstream",
    time_basis="arrival",
    threshold_count=58,
    watermark_s=None,
    nan_passes=False,
    separator=",",
)
# The `test` profile: the event-time detector with a ratio rule of 2 instead of 2.5.
TEST = RuleProfile(name="test", threshold_ratio=2.0, trigger_s=None, ttl_s=None)

PRESETS = {p.name: p for p in (STRUCTURED, DSTREAM, TEST)}
