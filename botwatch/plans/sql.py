"""DuckDB statements that restate some queries, used to test them.

Each statement reads the tables as views named after them
(``click_events`` ...).  They state what a query returns in plain SQL, so a
test can compare the Spark plan with an independent engine.  A statement
may use ``{window_features}``, ``{detect_bots}``, ``{arrival_features}``,
``{parse_log_lines}``, ``{scan_json_files}`` or ``{read_topics}`` to stand for
those statements as subqueries.
"""

from __future__ import annotations

from importlib import resources


# queries whose result is, by design, that of another statement
SAME_AS = {
    "stream_complete": "detect_bots",
    "stream_restart": "detect_bots",
    "incremental_file_ingest": "scan_json_files",
    "kafka_resume_offsets": "read_topics",
}


def _text(name: str) -> str:
    return resources.files("botwatch.plans").joinpath(f"{SAME_AS.get(name, name)}.sql").read_text()


def statement(name: str) -> str:
    """Text of ``<name>.sql`` stored beside the query code, with its subqueries filled in."""
    text = _text(name)
    inner = ("window_features", "detect_bots", "arrival_features", "parse_log_lines", "scan_json_files", "read_topics")
    while any("{" + i + "}" in text for i in inner):
        for i in inner:
            text = text.replace("{" + i + "}", "(" + _text(i) + ")")
    return text


# query name -> tables its statement reads
STATEMENTS = {
    "window_features": ("click_events",),
    "detect_bots": ("click_events",),
    "tumbling_features": ("click_events",),
    "activity_span": ("click_events",),
    "window_volume": ("click_events",),
    "bots_per_window": ("click_events",),
    "rule_ablation_counts": ("click_events",),
    "near_miss_groups": ("click_events",),
    "bot_ip_summary": ("click_events",),
    "ranked_bots": ("click_events",),
    "rank_within_window": ("click_events",),
    "top_bots_per_window": ("click_events",),
    "ip_profile": ("click_events",),
    "latest_event": ("click_events",),
    "arrival_features": ("click_events",),
    "event_time": ("click_events",),
    "format_events": ("click_events",),
    "show_blocklist": ("blocklist_entries",),
    "idempotent_sink": ("alert_feed",),
    "late_arrivals": ("click_events",),
    "collected_lists": ("click_events",),
    "rule_rate": ("click_events",),
    "rule_categories": ("click_events",),
    "rule_ratio": ("click_events",),
    "click_view_ratio": ("click_events",),
    "distinct_category_count": ("click_events",),
    "sql_functions": ("click_events",),
    "arrival_bots": ("click_events",),
    "snapshot_bots": ("click_events",),
    "alert_entries": ("alert_feed",),
    "late_rows_dropped": ("click_events",),
    "stream_append": ("click_events",),
    "blocklist_upsert": ("blocklist_entries", "click_events"),
    "bot_share_by_category": ("click_events",),
    "bot_sessions": ("click_events",),
    "parse_log_lines": ("click_lines",),
    "scan_json_files": ("click_lines",),
    "quarantine_bad_lines": ("click_lines",),
    "decode_payloads": ("kafka_records",),
    "read_topics": ("kafka_records",),
    "dstream_window_job": ("kafka_records",),
    "rdd_window_job": ("kafka_records",),
    "file_stream_job": ("click_lines",),
    "kafka_stream_job": ("kafka_records",),
    "parse_csv_events": ("click_events",),
    "stream_complete": ("click_events",),
    "stream_restart": ("click_events",),
    "incremental_file_ingest": ("click_lines",),
    "kafka_resume_offsets": ("kafka_records",),
}
