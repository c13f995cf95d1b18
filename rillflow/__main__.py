"""Command line: run one job over a folder of landed tables and write or show its result.

    python -m rillflow plans.ads:ad_click_count /data/tables --out /data/reports/ad_clicks
    python -m rillflow plans.sensors:jump_alert /data/tables --show 20
"""

from __future__ import annotations

import argparse
import importlib

from rillflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function under rillflow, e.g. plans.cdc:paid_order_wide")
    parser.add_argument("folder", help="folder holding the landed <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet here (a new folder)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit, else local[*])")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.split(":")
    job = getattr(importlib.import_module(f"rillflow.{module_name}"), func_name)
    spark = build_session(args.master or "local[*]")
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("error").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
