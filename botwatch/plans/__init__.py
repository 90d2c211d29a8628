"""Ready-made queries.  Each takes ``(spark, root)``, where ``root`` is a
folder of Parquet tables (``click_events.parquet`` and friends), and returns
a DataFrame; nothing is collected."""
