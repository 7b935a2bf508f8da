"""Run one job from the command line.

    python -m kahu JOB DATA_DIR [--output PATH] [--show N]
    spark-submit kahu/cli.py JOB DATA_DIR --output PATH

JOB is any runnable job in ``kahu.plans`` (``python -m kahu --list`` prints
them). The result is written as Parquet to ``--output`` (replacing it), or its
first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kahu.plans import analysis_jobs, ingest_jobs, landing_jobs, model_jobs, report_jobs, star_jobs, stream_jobs

PLAN_MODULES = [star_jobs, report_jobs, ingest_jobs, landing_jobs, stream_jobs, model_jobs, analysis_jobs]
# Building blocks of the plan modules that take (spark, data_dir) but are not jobs.
HELPERS = {"crash_lines", "current_star", "read_crashes", "star_root", "stored_model", "training_table"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public (spark, data_dir) job of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in HELPERS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kahu", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = SparkSession.builder.appName(f"kahu-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
