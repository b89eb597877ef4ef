"""Run one query over a folder of tables and write its result as Parquet.

    python -m plinth --list
    python -m plinth shared_ips /data/tables /data/out/shared_ips

Queries are the functions ``(spark, folder)`` of the modules in
:mod:`plinth.plans`.  Session settings (master, checkpoint folder, AQE)
come from ``spark-submit`` or the environment, as for any Spark job.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plinth.plans import accounts, feeds, graph, messages, streams, text

MODULES = [accounts, text, messages, feeds, graph, streams]


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query functions by name: public functions whose first parameters are (spark, folder)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__ or name.startswith("run_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and fn.__doc__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plinth", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="Parquet output path (overwritten)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name, fn in sorted(queries.items()):
            print(f"{name}: {fn.__doc__.strip().splitlines()[0]}")
        return 0
    if args.query not in queries or not args.folder or not args.out:
        parser.error("give a listed query name, a table folder and an output path")
    spark = SparkSession.builder.appName(f"plinth {args.query}").getOrCreate()
    queries[args.query](spark, args.folder).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
