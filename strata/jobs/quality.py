"""One data-quality report over the three silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import runtime
from strata.jobs import excel as excel_jobs
from strata.jobs import orders as order_jobs
from strata.plans import excel, orders, quality, users
from strata.sources import tables


def quality_report_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows: the order, workbook and users gate rules with their failures."""
    runtime.prepare(spark)
    now = runtime.run_time()
    parts = [
        ("silver.orders_cleaned", quality.orders_gate_report(order_jobs.silver_orders(spark, data_dir, now))),
        ("silver.excel_orders_cleaned", quality.check_excel_orders(excel_jobs.silver_excel_orders(spark, data_dir, now))),
        ("silver.stg_users", quality.user_integrity_rows(users.stg_users(tables.raw_users(spark, data_dir), now))),
    ]
    out = None
    for name, report in parts:
        rows = report.select(F.lit(name).alias("table_name"), "rule", "failures", "passed")
        out = rows if out is None else out.unionByName(rows)
    return out


def gate_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver order and workbook rows that break a gate rule, with the bronze row each was made from."""
    runtime.prepare(spark)
    now = runtime.run_time()
    return quality.gate_failure_rows(
        orders.clean_orders(order_jobs.bronze_orders(spark, data_dir), now, "row_id"),
        excel.clean_excel_orders(tables.sheet_rows(spark, data_dir), now, "file_name", "sheet_row"))


# ------------------------------------------------------------------ result SQL
# DuckDB SQL over the raw tables, used to test the report above.
def _quality_report_all_sql() -> str:
    from strata.jobs.excel import CHECK_EXCEL_ORDERS_SQL
    from strata.jobs.orders import ORDERS_QUALITY_GATE_SQL
    from strata.jobs.users import _LATEST_USERS_SQL

    users = f"""
SELECT 'dup_ids' AS rule, count(*) - count(DISTINCT id) AS failures, count(*) - count(DISTINCT id) = 0 AS passed
FROM ({_LATEST_USERS_SQL})
UNION ALL
SELECT 'null_emails', count(*) - count(email), count(*) - count(email) = 0 FROM ({_LATEST_USERS_SQL})
"""
    return f"""
SELECT 'silver.orders_cleaned' AS table_name, * FROM ({ORDERS_QUALITY_GATE_SQL})
UNION ALL SELECT 'silver.excel_orders_cleaned', * FROM ({CHECK_EXCEL_ORDERS_SQL})
UNION ALL SELECT 'silver.stg_users', * FROM ({users})
"""


QUALITY_REPORT_ALL_SQL = _quality_report_all_sql()


def _gate_failure_rows_sql() -> str:
    from strata.jobs.excel import CLEAN_EXCEL_ORDERS_SQL
    from strata.jobs.orders import KEPT_ORDERS_SQL

    silver = CLEAN_EXCEL_ORDERS_SQL.replace("SELECT ", "SELECT file_name, sheet_row, ", 1)
    return f"""
SELECT 'silver.orders_cleaned' AS table_name, 'positive_amount' AS rule, order_id, amount, NULL AS file_name,
       row_id AS source_row
FROM ({KEPT_ORDERS_SQL}) WHERE amount <= 0
UNION ALL
SELECT 'silver.excel_orders_cleaned', 'unique_order_id', order_id, amount, file_name, sheet_row
FROM ({silver}) WHERE order_id IN (SELECT order_id FROM ({silver}) GROUP BY order_id HAVING count(*) > 1)
"""


GATE_FAILURE_ROWS_SQL = _gate_failure_rows_sql()
