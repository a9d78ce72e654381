"""Run one job from the command line.

    python -m quarry plans.orders.run_daily_product_revenue /data/shop [--master local[*]] [--show 20]

The job is any ``run_*`` function of ``quarry.plans`` (a function of a Spark
session and a folder of tables). It runs in a session made by
``quarry.session.build_session``; the result's schema, row count and first
rows are printed.
"""

from __future__ import annotations

import argparse
import importlib


def resolve(name: str):
    """The job function named ``plans.<module>.<function>`` (the ``quarry.`` prefix is optional)."""
    dotted = name if name.startswith("quarry.") else f"quarry.{name}"
    module_name, _, function_name = dotted.rpartition(".")
    if not module_name.startswith("quarry.plans.") or not function_name.startswith("run_"):
        raise SystemExit(f"{name}: expected plans.<module>.run_<job>")
    return getattr(importlib.import_module(module_name), function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", help="plans.<module>.run_<job>, e.g. plans.orders.run_order_revenue")
    parser.add_argument("tables", help="folder holding one <table>.parquet per table")
    parser.add_argument("--master", default=None, help="Spark master (default: the cluster's own)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    from quarry.session import build_session

    spark = build_session(args.master)
    result = job(spark, args.tables)
    result.printSchema()
    print(f"rows: {result.count()}")
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
