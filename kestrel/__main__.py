"""Run one job of :mod:`kestrel.plans` over a folder of tables and print or write its result.

    python -m kestrel JOB FOLDER [--out PATH] [--rows N]
    python -m kestrel --list
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from kestrel.plans import clustering, corpus, deliveries, feeds, groups, reviews, streams

_MODULES = (reviews, corpus, clustering, groups, feeds, deliveries, streams)


def jobs() -> dict:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    spark = SparkSession.builder.appName(f"kestrel {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
