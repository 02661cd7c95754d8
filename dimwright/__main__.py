"""Run one job from the command line.

    python -m dimwright JOB DATA_DIR [--set NAME=VALUE ...] [--output PATH] [--show N]
    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \
        --py-files dimwright.zip dimwright/__main__.py JOB DATA_DIR [--output PATH]

``JOB`` is a function name from :mod:`dimwright.jobs`.  The result is written
as Parquet to ``--output`` (a new folder), or its first rows are printed.
The session takes its settings (``spark.checkpoint.dir`` among them) from
``spark-submit`` or ``spark-defaults.conf``.  ``--set dept_name=Legal`` passes
a parameter of the job.  A load job that rejects its input exits with status
2, after writing the violations if it returns any.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dimwright import jobs
from dimwright.plans.star import StagingRejected
from dimwright.plans.workforce_load import WorkforceRejected


# Jobs whose rows are the reasons why nothing was loaded.
REPORTS_VIOLATIONS = {"load_workforce"}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="dimwright", description="Run one dimwright job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    given = dict(pair.partition("=")[::2] for pair in args.set)
    unknown = set(given) - set(list(inspect.signature(table[args.job]).parameters)[2:])
    if unknown:
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"dimwright-{args.job}").getOrCreate()
    try:
        result = table[args.job](spark, args.data_dir, **given)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        if args.job in REPORTS_VIOLATIONS and not result.isEmpty():
            return 2
    except (StagingRejected, WorkforceRejected) as rejected:
        print(rejected, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
