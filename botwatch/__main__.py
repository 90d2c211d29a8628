"""Run one batch query over a folder of tables and write its result as Parquet.

    python -m botwatch detect_bots /data/clicks /data/out/bots

The query is looked up by name among the ready-made queries in
``botwatch.plans``; the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ["event_windows", "arrival_windows", "kafka_windows", "events", "parsing", "profiles", "blocklist", "replay", "traffic"]


def find_query(name: str):
    """The query function called ``name`` (or ``name + '_query'``) in one of the plan modules."""
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"botwatch.plans.{module_name}")
        for candidate in (name, f"{name}_query"):
            fn = getattr(module, candidate, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    parser = argparse.ArgumentParser(prog="python -m botwatch", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, e.g. detect_bots")
    parser.add_argument("root", help="folder holding <table>.parquet datasets")
    parser.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    fn = find_query(args.query)
    session = spark or SparkSession.builder.appName(f"botwatch-{args.query}").getOrCreate()
    fn(session, args.root).write.mode("errorifexists").parquet(args.out)
    return args.out


if __name__ == "__main__":
    main()
