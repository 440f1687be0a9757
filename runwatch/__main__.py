"""Command line: ``python -m runwatch refresh|job ...``.

    python -m runwatch refresh --input DIR --output DIR [--export DIR]
        Rebuild, audit and publish the five monitoring tables from the raw
        inputs in DIR, then export them as CSV.
    python -m runwatch job NAME --input DIR [--output DIR] [--show N]
        Run one batch job and write its result as Parquet (or show N rows).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from runwatch.plans import bookings, learning, monitoring, storage
from runwatch.plans.inputs import Inputs


def _job(name: str):
    for module in (monitoring, storage, learning, bookings):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild and publish the five monitoring tables")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--output", required=True)
    refresh.add_argument("--export")
    job = sub.add_parser("job", help="run one job")
    job.add_argument("name")
    job.add_argument("--input", required=True)
    job.add_argument("--output")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("runwatch").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if args.command == "refresh":
        storage.refresh_monitoring(spark, Inputs(spark, args.input), args.output, args.export).show()
    else:
        result = _job(args.name)(spark, args.input)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
