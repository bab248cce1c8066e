"""Command line: run one job over a folder of tables and write its result.

    python -m lifelens JOB DATA_DIR OUTPUT [--set NAME=VALUE ...] [--format parquet|csv] [--master local[8]]

`--set` gives an option of the job, such as sheet, as-of, profit, months,
csv-path or, for streams, the work-dir from which a restart resumes.

The session is created with adaptive execution on; pass Spark settings with
`spark-submit --conf ...` when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lifelens.plans import (
    baskets,
    cancellations,
    feed,
    historical,
    history,
    kpis,
    markets,
    percentiles,
    predicted,
    profiling,
    recommendations,
    refresh,
    rfm,
    scorecard,
    sheets,
    workbooks,
)
from lifelens.streaming import feed_streams

# Every `run_` function of these modules is a job, named without the prefix.
MODULES = (
    profiling, rfm, historical, predicted, sheets, kpis, feed, workbooks, feed_streams,
    history, scorecard, baskets, recommendations, cancellations, refresh, percentiles, markets,
)
JOBS = {
    name.removeprefix("run_"): job
    for module in MODULES
    for name, job in vars(module).items()
    if name.startswith("run_") and job.__module__ == module.__name__
}

OPTION_TYPES = {"str": str, "int": int, "float": float}


def job_options(job: str, pairs: list[str]) -> dict[str, object]:
    """NAME=VALUE pairs as arguments of a job, each of the type that the job declares."""
    kinds = {
        name.replace("_", "-"): OPTION_TYPES[kind]
        for name, parameter in list(inspect.signature(JOBS[job]).parameters.items())[2:]
        if (kind := str(parameter.annotation).removesuffix(" | None")) in OPTION_TYPES
    }
    options = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        name = name.replace("_", "-")
        if name not in kinds:
            raise SystemExit(f"{job} has no option {name}; it has: {', '.join(kinds) or 'none'}")
        options[name.replace("-", "_")] = kinds[name](value)
    return options


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lifelens", description="Run one customer-analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding invoice_lines.parquet, line_feed.parquet, workbooks.parquet")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master when not run through spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    args = parse_args(sys.argv[1:] if argv is None else argv)
    options = job_options(args.job, args.set)
    builder = SparkSession.builder.appName(f"lifelens-{args.job}").config("spark.sql.adaptive.enabled", "true")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **options)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0
