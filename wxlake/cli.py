"""Command-line runner for the batch jobs.

    spark-submit --py-files wxlake.zip wxlake/__main__.py JOB --tables DIR [--output PATH] [--show N]
    python -m wxlake JOB --tables DIR [--output PATH] [--show N]

``JOB`` is any ``run_<name>`` job of the plan modules (``wxlake --list`` shows
them). The job reads ``{DIR}/{table}.parquet``; its result is written as
Parquet to ``--output`` (replacing it), or ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wxlake.plans import (
    catalog,
    climate,
    estimates,
    homogenization,
    increments,
    models,
    pipelines,
    quality,
    reports,
    steps,
)

MODULES = [reports, pipelines, climate, quality, catalog, estimates, models, homogenization, increments, steps]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>`` function of the plan modules, by ``name``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name.removeprefix("run_")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wxlake", description="Run a wxlake batch job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. yearly_temperature")
    parser.add_argument("--tables", help="folder holding readings.parquet, stations.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --output is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.tables:
        parser.error("--tables is required")
    spark = SparkSession.builder.appName(f"wxlake-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
