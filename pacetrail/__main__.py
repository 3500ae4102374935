"""Run one job from the command line.

    python -m pacetrail <job> <tables folder> [--output PATH] [--show N]

The job is any public function of ``pacetrail.queries`` taking
(spark, folder).  With --output the result is written there as Parquet;
otherwise its first rows are printed.  The session comes from
``spark-submit`` settings when present, else a local one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pacetrail import queries
from pacetrail.session import local_session


def jobs() -> dict:
    """Public (spark, folder) functions of the queries module."""
    found = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if len(params) >= 2 and all(p.default is not inspect.Parameter.empty for p in params[2:]) and fn.__doc__:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m pacetrail", description="Run one pacetrail job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the service's tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = active if active is not None else local_session()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
