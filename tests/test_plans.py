"""Physical plans: the batch jobs stay in the JVM (no Python evaluation), filters and
column pruning reach the Parquet scans, and the latest-row rule is a group limit."""

from __future__ import annotations

import pytest

from strata.jobs import access, excel, history, orders, quality, users

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    orders.current_bronze_orders, orders.clean_orders, orders.sales_financial_kpis, orders.orders_quality_gate,
    history.read_orders_as_of, history.snapshot_summaries, history.orders_changes_between,
    history.deleted_orders_not_restored, history.sales_kpis_by_snapshot, history.orders_gate_by_snapshot,
    excel.clean_excel_orders, excel.excel_sales_kpis, users.stg_users, users.users_summary,
    quality.quality_report_all, access.audit_access, access.effective_privileges, access.schema_ownership,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JOBS, ids=[f.__name__ for f in JOBS])
def test_no_python_in_batch_jobs(spark, sf_dir, fn):
    plan = plan_of(fn(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def silver_plan(spark, sf_dir) -> str:
    """Plan of the silver orders model over current bronze (the job writes its result)."""
    return plan_of(orders.silver_orders(spark, sf_dir))


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    plan = silver_plan(spark, sf_dir)
    raw_scan = [line for line in plan.splitlines() if "raw_orders.parquet" in line][0]
    assert "customer_email" not in raw_scan
    snaps = [line for line in plan.splitlines() if "table_snapshots.parquet" in line]
    assert any("EqualTo(table_name,bronze.orders)" in line for line in snaps)


def test_latest_row_is_a_group_limit_around_one_shuffle(spark, sf_dir):
    plan = silver_plan(spark, sf_dir)
    assert plan.count("WindowGroupLimit") >= 2


def test_access_labels_need_no_join(spark, sf_dir):
    plan = plan_of(access.audit_access(spark, sf_dir))
    assert "Join" not in plan and "Exchange" not in plan
