"""Every batch query against its result SQL, run by DuckDB over the same raw tables.

Run-time stamp columns cannot be stated by SQL and are left out of the comparison.
"""

from __future__ import annotations

import pytest

from strata.jobs import access, bronze_orders, bronze_users, excel, history, orders, quality, sales, users
from tests.conftest import assert_same_rows

CASES = [
    (orders.current_bronze_orders, orders.CURRENT_BRONZE_ORDERS_SQL, ()),
    (orders.uncommitted_order_rows, orders.UNCOMMITTED_ORDER_ROWS_SQL, ()),
    (orders.clean_orders, orders.CLEAN_ORDERS_SQL, ("transformed_at",)),
    (orders.sales_financial_kpis, orders.SALES_FINANCIAL_KPIS_SQL, ("last_calculated_at",)),
    (orders.order_status_moves, orders.ORDER_STATUS_MOVES_SQL, ()),
    (sales.monthly_sales, sales.MONTHLY_SALES_SQL, ()),
    (sales.customer_cohorts, sales.CUSTOMER_COHORTS_SQL, ()),
    (orders.check_positive_amounts, orders.CHECK_POSITIVE_AMOUNTS_SQL, ()),
    (orders.check_duplicate_order_ids, orders.CHECK_DUPLICATE_ORDER_IDS_SQL, ()),
    (orders.orders_quality_gate, orders.ORDERS_QUALITY_GATE_SQL, ()),
    (history.list_snapshots, history.LIST_SNAPSHOTS_SQL, ()),
    (history.latest_snapshots, history.LATEST_SNAPSHOTS_SQL, ()),
    (history.read_orders_as_of, history.READ_ORDERS_AS_OF_SQL, ()),
    (history.snapshot_summaries, history.SNAPSHOT_SUMMARIES_SQL, ()),
    (history.orders_changes_between, history.ORDERS_CHANGES_BETWEEN_SQL, ()),
    (history.deleted_orders_not_restored, history.DELETED_ORDERS_NOT_RESTORED_SQL, ()),
    (history.sales_kpis_as_of, history.SALES_KPIS_AS_OF_SQL, ("last_calculated_at",)),
    (history.sales_kpis_by_snapshot, history.SALES_KPIS_BY_SNAPSHOT_SQL, ()),
    (history.orders_gate_by_snapshot, history.ORDERS_GATE_BY_SNAPSHOT_SQL, ()),
    (history.excel_orders_as_of, history.EXCEL_ORDERS_AS_OF_SQL, ()),
    (history.sheet_load_summaries, history.SHEET_LOAD_SUMMARIES_SQL, ()),
    (excel.clean_excel_orders, excel.CLEAN_EXCEL_ORDERS_SQL, ("processed_at",)),
    (excel.excel_sales_kpis, excel.EXCEL_SALES_KPIS_SQL, ("calculated_at",)),
    (excel.excel_sales_kpis_raw, excel.EXCEL_SALES_KPIS_RAW_SQL, ("calculated_at",)),
    (excel.check_excel_orders, excel.CHECK_EXCEL_ORDERS_SQL, ()),
    (excel.excel_kpis_by_load, excel.EXCEL_KPIS_BY_LOAD_SQL, ()),
    (users.stg_users, users.STG_USERS_SQL, ("transformed_at",)),
    (users.stg_users_all, users.STG_USERS_ALL_SQL, ("transformed_at",)),
    (users.stg_users_detailed, users.STG_USERS_DETAILED_SQL, ("transformed_at",)),
    (users.users_history, users.USERS_HISTORY_SQL, ()),
    (users.users_summary, users.USERS_SUMMARY_SQL, ("calculated_at",)),
    (users.users_summary_detailed, users.USERS_SUMMARY_DETAILED_SQL, ("calculated_at",)),
    (users.check_user_integrity, users.CHECK_USER_INTEGRITY_SQL, ()),
    (users.check_unique_user_ids, users.CHECK_UNIQUE_USER_IDS_SQL, ()),
    (users.check_not_null_users, users.CHECK_NOT_NULL_USERS_SQL, ()),
    (quality.quality_report_all, quality.QUALITY_REPORT_ALL_SQL, ()),
    (quality.gate_failure_rows, quality.GATE_FAILURE_ROWS_SQL, ()),
    (access.access_requests_late, access.ACCESS_REQUESTS_LATE_SQL, ()),
    (access.audit_access, access.AUDIT_ACCESS_SQL, ()),
    (access.effective_privileges, access.EFFECTIVE_PRIVILEGES_SQL, ()),
    (access.denied_requests_by_user, access.DENIED_REQUESTS_BY_USER_SQL, ()),
    (access.rule_hit_counts, access.RULE_HIT_COUNTS_SQL, ()),
    (access.schema_ownership, access.SCHEMA_OWNERSHIP_SQL, ()),
]


@pytest.mark.parametrize("fn,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_its_sql(spark, duck, sf_dir, fn, sql, drop):
    got = fn(spark, sf_dir).toPandas()
    want = duck.execute(sql).df()
    assert_same_rows(got, want, drop=drop)


WRITING_CASES = [
    (bronze_orders.delete_orders_where, bronze_orders.DELETE_ORDERS_WHERE_SQL, ()),
    (bronze_orders.restore_deleted_orders, bronze_orders.RESTORE_DELETED_ORDERS_SQL, ()),
    (bronze_orders.recovery_reconciliation, bronze_orders.RECOVERY_RECONCILIATION_SQL, ()),
    (bronze_orders.orders_elt_run, bronze_orders.ORDERS_ELT_RUN_SQL, ()),
    (bronze_users.rejected_user_payloads, bronze_users.REJECTED_USER_PAYLOADS_SQL, ()),
]


@pytest.mark.parametrize("fn,sql,drop", WRITING_CASES, ids=[c[0].__name__ for c in WRITING_CASES])
def test_writing_job_matches_its_sql(spark, duck, sf_dir, fn, sql, drop):
    got = fn(spark, sf_dir).toPandas()
    want = duck.execute(sql).df()
    assert_same_rows(got, want, drop=drop)
