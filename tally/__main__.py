"""Run one job over a data folder and write its result as Parquet.

    python -m tally JOB DATA_DIR OUT_DIR      run JOB(spark, DATA_DIR), write to OUT_DIR (new)
    python -m tally --list                    list the jobs

Jobs are the functions of ``tally.plans`` that take ``(spark, data_dir)``.  The session comes
from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable


def available_jobs() -> dict[str, Callable]:
    """Every ``tally.plans`` function callable as ``job(spark, data_dir)``."""
    import tally.plans

    jobs = {}
    for info in pkgutil.iter_modules(tally.plans.__path__):
        module = importlib.import_module(f"tally.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_optional:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tally {args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
