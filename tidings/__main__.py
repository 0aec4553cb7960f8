"""Run one job from the command line.

    spark-submit --master yarn -m tidings topic_mean_sentiment /data/news --out /data/reports/tone
    python -m tidings --list

The job's result is written as Parquet to ``--out`` (replacing it) or, with
``--show N``, printed. The session comes from spark-submit's settings; it
must name a shared ``spark.checkpoint.dir`` for the jobs that write tables.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidings.plans import estimates, exports, headlines, history, learning, lexicons, profiles, responses, sentiment, terms
from tidings.streaming import jobs as streams

MODULES = (headlines, profiles, sentiment, terms, responses, history, exports, estimates, learning, lexicons, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidings", description="Run a headline analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--store", help="stored clean table, for the jobs that start from it")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.folder:
        parser.error("give a job name from --list and a table folder")
    spark = SparkSession.builder.appName(f"tidings-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder, **({"store": args.store} if args.store else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
