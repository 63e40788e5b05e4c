"""Run one job from the command line and save its result as Parquet.

    python -m fleetpulse JOB TABLES_DIR OUTPUT_DIR [name=value ...]

``TABLES_DIR`` holds the fleet tables as ``<table>.parquet``. Parameters are
passed as ``name=value`` and parsed as Python literals, e.g. ``hours=(8,10)``
or ``metric='Total Revenue'``. ``python -m fleetpulse --list`` lists the jobs.
"""

from __future__ import annotations

import ast
import sys

from pyspark.sql import SparkSession

from fleetpulse.plans.catalog import JOBS


def _param(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if len(argv) < 3 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    name, tables_dir, output_dir = argv[:3]
    params = dict(_param(p) for p in argv[3:])
    spark = SparkSession.builder.appName(f"fleetpulse-{name}").getOrCreate()
    JOBS[name](spark, tables_dir, **params).write.mode("errorifexists").parquet(output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
