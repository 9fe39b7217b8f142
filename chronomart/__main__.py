"""Command line: ``python -m chronomart <command> ...`` under ``spark-submit`` or plain Python.

Commands
  build    LANDING OUT                    histories, dimensions, fact, rollup and checks below OUT
  refresh  LANDING WAREHOUSE CHECKPOINT   land new change files, advance histories, rebuild marts
  load     LANDING WAREHOUSE              load CSV drops of both change logs, snapshot the masters, rebuild marts
  run      JOB LANDING OUT                write one job's result (see ``--list``) to OUT as Parquet
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from chronomart.plans import jobs
from chronomart.plans.scheduled import scheduled_run
from chronomart.sources.raw import RawTables, source_scan
from chronomart.streaming import refresh as R

# Jobs that can be written with ``run``: name -> function of (spark, landing folder).
JOBS = {
    "source_scan": source_scan,
    "customer_feed": jobs.customer_feed,
    "product_feed": jobs.product_feed,
    "order_lines": jobs.usd_order_lines,
    "fx_rate_per_line": jobs.fx_rate_per_line,
    "calendar": jobs.calendar,
    "customer_history": jobs.customer_history_by_schedule,
    "product_history": jobs.product_history_by_schedule,
    "customer_dimension": jobs.customer_dimension,
    "product_dimension": jobs.product_dimension,
    "stores": jobs.stores,
    "sales_fact": jobs.sales_fact,
    "sales_by_segment": jobs.monthly_segment_revenue,
    "sales_by_current_segment": jobs.monthly_current_segment_revenue,
    "sales_by_store": jobs.monthly_store_revenue,
    "fx_rate_basis": jobs.rate_basis_report,
    "segment_migration": jobs.segment_moves,
    "customer_cohorts": jobs.cohort_report,
    "price_vs_catalog": jobs.catalog_price_report,
    "attribution_gap": jobs.attribution_gap,
    "unmatched_lines": jobs.unmatched_lines,
    "reconciliation": jobs.revenue_reconciliation,
    "declared_checks": jobs.declared_checks,
    "raw_constraints": jobs.raw_constraint_violations,
    "history_defects": jobs.history_defects,
    "event_id_repeats": jobs.repeated_event_ids,
    "key_violations": jobs.key_violations,
    "events_without_master": jobs.events_without_master,
    "lines_without_revenue": jobs.lines_without_revenue,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chronomart", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command")
    build = sub.add_parser("build")
    build.add_argument("landing")
    build.add_argument("out")
    build.add_argument("--run-at", type=dt.datetime.fromisoformat, nargs="+", metavar="TIME", help="snapshot run times in UTC instead of the standing schedule")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("landing")
    refresh.add_argument("warehouse")
    refresh.add_argument("checkpoint")
    refresh.add_argument("--max-files-per-trigger", type=int, default=None)
    load = sub.add_parser("load")
    load.add_argument("landing")
    load.add_argument("warehouse")
    load.add_argument("--customer-changes", nargs="*", default=[], metavar="FILE", help="CSV drops of customer change events")
    load.add_argument("--product-changes", nargs="*", default=[], metavar="FILE", help="CSV drops of product change events")
    load.add_argument("--run-at", type=dt.datetime.fromisoformat, help="run time in UTC, by default now; repeat it to repeat a run")
    run = sub.add_parser("run")
    run.add_argument("job", nargs="?")
    run.add_argument("landing", nargs="?")
    run.add_argument("out", nargs="?")
    run.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "run" and args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.command is None or (args.command == "run" and not (args.job and args.landing and args.out)):
        parser.print_help()
        return 2

    spark = SparkSession.builder.appName(f"chronomart-{args.command}").getOrCreate()
    if args.command == "build":
        jobs.build_warehouse(spark, args.landing, args.out, args.run_at)
    elif args.command == "refresh":
        R.refresh(
            spark, args.landing, args.warehouse, args.checkpoint, max_files_per_trigger=args.max_files_per_trigger
        )
    elif args.command == "load":
        drops = {"customer_changes": args.customer_changes, "product_changes": args.product_changes}
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        print(scheduled_run(spark, RawTables(spark, args.landing), drops, args.warehouse, args.run_at or now))
    else:
        if args.job not in JOBS:
            print(f"unknown job {args.job}; see --list", file=sys.stderr)
            return 2
        JOBS[args.job](spark, args.landing).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
