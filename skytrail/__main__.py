"""Command line: list the jobs, or run one over a data folder.

    python -m skytrail list
    python -m skytrail run airport_cancellation_rate /data/folder --output /out/rates
    spark-submit -m skytrail run pagerank_scores /data/folder --show 20

A job reads the tables it needs from ``DATA_DIR/<name>.parquet``. With ``--output``
its result is written there as Parquet (replacing what is there); otherwise the
first ``--show`` rows are printed. The session comes from ``getOrCreate``, so
settings passed to spark-submit apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from skytrail.operators import flights, graph, pagerank, places, players
from skytrail.plans import flight_jobs, graph_jobs, place_jobs, stream_jobs, subscriber_jobs, table_jobs

JOB_MODULES = [flight_jobs, place_jobs, graph_jobs, subscriber_jobs, table_jobs, stream_jobs]
OPERATOR_MODULES = [flights, places, graph, pagerank, players]


def describe(name: str, job: Callable) -> str:
    """First line of the job's docstring, or of the operator of the same name."""
    for fn in [job] + [getattr(m, name) for m in OPERATOR_MODULES if hasattr(m, name)]:
        lines = (fn.__doc__ or "").strip().splitlines()
        if lines:
            return lines[0]
    return ""


def available_jobs() -> dict[str, Callable]:
    """Every public job function taking (spark, data_dir), by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skytrail", description="Run a skytrail job over a data folder.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}\t{describe(name, fn)}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m skytrail list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"skytrail {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
