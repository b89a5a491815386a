"""Command line: run one job over a data folder and show or write its result.

    python -m strata list
    python -m strata run sales_financial_kpis /data/lake
    python -m strata run audit_access /data/lake --out /data/reports/audit --format parquet
    python -m strata daily-orders /data/lake /landing/2026-05-01 /data/warehouse
    python -m strata nightly /data/lake /landing/workbooks /data/warehouse

``daily-orders`` appends a landed batch to the bronze orders of a warehouse that runs
share, and refreshes silver and gold there.  It exits with 1 when the quality gate
fails; gold then keeps its rows.  ``nightly`` refreshes orders, workbooks and users in
such a warehouse and shows what its tables hold.  It runs all three to the end and exits
with 1 when any of their gates failed.

Workbook jobs (``ingest_workbooks``, ``excel_raw_run``, ``excel_clean_run``) take the
folder of ``.xlsx`` files instead of the data folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata import runtime
from strata.jobs import access, bronze_excel, bronze_orders, bronze_users, excel, history, nightly, orders, quality
from strata.jobs import sales, users
from strata.jobs.publish import open_warehouse
from strata.plans.quality import QualityGateError
from strata.sources import tables

JOBS = {
    "current_bronze_orders": orders.current_bronze_orders,
    "uncommitted_order_rows": orders.uncommitted_order_rows,
    "clean_orders": orders.clean_orders,
    "sales_financial_kpis": orders.sales_financial_kpis,
    "order_status_moves": orders.order_status_moves,
    "monthly_sales": sales.monthly_sales,
    "check_positive_amounts": orders.check_positive_amounts,
    "check_duplicate_order_ids": orders.check_duplicate_order_ids,
    "orders_quality_gate": orders.orders_quality_gate,
    "list_snapshots": history.list_snapshots,
    "latest_snapshots": history.latest_snapshots,
    "read_orders_as_of": history.read_orders_as_of,
    "snapshot_summaries": history.snapshot_summaries,
    "orders_changes_between": history.orders_changes_between,
    "deleted_orders_not_restored": history.deleted_orders_not_restored,
    "sales_kpis_as_of": history.sales_kpis_as_of,
    "sales_kpis_by_snapshot": history.sales_kpis_by_snapshot,
    "orders_gate_by_snapshot": history.orders_gate_by_snapshot,
    "excel_orders_as_of": history.excel_orders_as_of,
    "sheet_load_summaries": history.sheet_load_summaries,
    "clean_excel_orders": excel.clean_excel_orders,
    "excel_sales_kpis": excel.excel_sales_kpis,
    "excel_sales_kpis_raw": excel.excel_sales_kpis_raw,
    "check_excel_orders": excel.check_excel_orders,
    "excel_kpis_by_load": excel.excel_kpis_by_load,
    "stg_users": users.stg_users,
    "stg_users_all": users.stg_users_all,
    "stg_users_detailed": users.stg_users_detailed,
    "users_history": users.users_history,
    "users_summary": users.users_summary,
    "users_summary_detailed": users.users_summary_detailed,
    "users_summary_approx": users.users_summary_approx,
    "check_user_integrity": users.check_user_integrity,
    "check_unique_user_ids": users.check_unique_user_ids,
    "check_not_null_users": users.check_not_null_users,
    "quality_report_all": quality.quality_report_all,
    "gate_failure_rows": quality.gate_failure_rows,
    "access_requests_late": access.access_requests_late,
    "audit_access": access.audit_access,
    "effective_privileges": access.effective_privileges,
    "denied_requests_by_user": access.denied_requests_by_user,
    "rule_hit_counts": access.rule_hit_counts,
    "schema_ownership": access.schema_ownership,
    "ensure_tables": bronze_orders.ensure_tables,
    "delete_orders_where": bronze_orders.delete_orders_where,
    "restore_deleted_orders": bronze_orders.restore_deleted_orders,
    "recovery_reconciliation": bronze_orders.recovery_reconciliation,
    "orders_elt_run": bronze_orders.orders_elt_run,
    "upsert_orders_silver": bronze_orders.upsert_orders_silver,
    "ingest_json_users": bronze_users.ingest_json_users,
    "rejected_user_payloads": bronze_users.rejected_user_payloads,
    "users_elt_run": bronze_users.users_elt_run,
    "users_elt_run_all": bronze_users.users_elt_run_all,
    "users_models_run": bronze_users.users_models_run,
    "excel_silver_by_city": bronze_excel.excel_silver_by_city,
    "ingest_workbooks": bronze_excel.ingest_workbooks,
    "excel_raw_run": bronze_excel.excel_raw_run,
    "excel_clean_run": bronze_excel.excel_clean_run,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run a strata job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data", help="data folder with the raw tables (workbook folder for workbook jobs)")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    daily = sub.add_parser("daily-orders", help="append an order batch, then refresh silver and gold")
    daily.add_argument("data", help="data folder with the raw tables")
    daily.add_argument("batch", help="folder or file of the landed batch (JSON lines)")
    daily.add_argument("warehouse", help="folder of the warehouse")
    night = sub.add_parser("nightly", help="refresh orders, workbooks and users in one warehouse")
    night.add_argument("data", help="data folder with the raw tables")
    night.add_argument("workbooks", help="folder of the landed workbooks")
    night.add_argument("warehouse", help="folder of the warehouse")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.command == "daily-orders":
        spark = SparkSession.builder.appName("strata-daily-orders").getOrCreate()
        warehouse = open_warehouse(spark, args.data, "daily-orders", args.warehouse)
        try:
            bronze_orders.run_orders_pipeline(warehouse, args.batch, runtime.run_time())
        except QualityGateError as error:
            print(error, file=sys.stderr)
            return 1
        return 0
    if args.command == "nightly":
        spark = SparkSession.builder.appName("strata-nightly").getOrCreate()
        warehouse = open_warehouse(spark, args.data, "nightly", args.warehouse)
        report = nightly.run_nightly(warehouse, args.workbooks, tables.user_payloads(spark, args.data), runtime.run_time())
        report.show(truncate=False)
        return 0 if report.where("NOT gate_passed").isEmpty() else 1
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
