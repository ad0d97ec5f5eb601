"""Run one job from the command line.

    python -m tripkit list
    python -m tripkit run star_schema_build /data/trips [--output /data/out/build] [--show 20]

A job reads the raw tables of the data folder and either shows its first rows
or writes its full result as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripkit.plans import jobs as batch_jobs
from tripkit.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripkit", description="Run a trip analytics job on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the raw tables as Parquet")
    run.add_argument("--output", help="write the full result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m tripkit list'")
    spark = SparkSession.builder.appName(f"tripkit-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
