"""Run one job from the command line.

    python -m tidewater traffic.traffic_dashboard_batch /data/landing --out /data/dashboard
    python -m tidewater orders.late_orders /data/landing --show 20

The job is named as ``<module>.<function>`` under ``tidewater.plans``; the
folder holds the landed tables.  ``--out`` writes the result as Parquet
(overwriting that path); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from tidewater.session import build_session


def resolve(job: str):
    module, _, function = job.rpartition(".")
    if not module:
        raise SystemExit("name the job as <module>.<function>, for example traffic.traffic_dashboard_batch")
    return getattr(importlib.import_module(f"tidewater.plans.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run one tidewater job over a folder of tables.")
    parser.add_argument("job", help="<module>.<function> under tidewater.plans")
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = resolve(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
