"""Run one job from the command line.

    python -m quarry.run racing.driver_standings /data/tables --out /data/reports/standings
    python -m quarry.run taxi.trips_gold_daily /data/tables --show 20

The job is ``<module>.<function>`` under ``quarry.plans``, a function taking
``(spark, root)``.  Its result is written as Parquet to ``--out`` and/or
printed with ``--show``.  Spark settings come from the usual
``spark-submit``/``spark-defaults`` configuration; ``--master`` is only for
runs outside a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<function>, e.g. racing.driver_standings")
    return getattr(importlib.import_module(f"quarry.plans.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m quarry.run", description=__doc__.split("\n\n")[0])
    p.add_argument("job", help="<module>.<function> under quarry.plans")
    p.add_argument("root", help="folder of Parquet tables named after their table")
    p.add_argument("--out", help="write the result as Parquet here")
    p.add_argument("--show", type=int, default=0, help="print this many rows")
    p.add_argument("--master", default=None, help="Spark master for runs outside a cluster, e.g. local[*]")
    args = p.parse_args(argv)
    fn = resolve(args.job)
    spark = build_session(args.master) if args.master else _submitted_session()
    df = fn(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


def _submitted_session():
    """The session ``spark-submit`` configured (master and settings from it)."""
    from pyspark.sql import SparkSession
    return SparkSession.builder.appName("quarry").getOrCreate()


if __name__ == "__main__":
    main()
