"""Runnable workbook-order queries over ``sheet_rows`` (bronze workbook rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import runtime
from strata.jobs.publish import publish
from strata.plans import excel, quality
from strata.sources import tables


def silver_excel_orders(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    return excel.clean_excel_orders(tables.sheet_rows(spark, data_dir), runtime.run_time(now))


def clean_excel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver workbook orders: latest row per raw id, positive amount, trimmed, dated.

    Full refresh of ``silver.excel_orders_cleaned``; returns its rows.
    """
    runtime.prepare(spark)
    return publish(spark, data_dir, "silver.excel_orders_cleaned", lambda wh: silver_excel_orders(spark, data_dir))


def excel_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold workbook KPIs per category from silver workbook orders.

    Full refresh of ``gold.excel_sales_kpis``; returns its rows.
    """
    runtime.prepare(spark)
    now = runtime.run_time()
    return publish(spark, data_dir, "gold.excel_sales_kpis",
                   lambda wh: excel.excel_sales_kpis(silver_excel_orders(spark, data_dir, now), now))


def excel_sales_kpis_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook KPIs per raw category straight from bronze rows.

    Full refresh of ``gold.excel_sales_kpis``; returns its rows.
    """
    runtime.prepare(spark)
    return publish(spark, data_dir, "gold.excel_sales_kpis",
                   lambda wh: excel.excel_sales_kpis_raw(tables.sheet_rows(spark, data_dir), runtime.run_time()))


def excel_kpis_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw workbook KPIs per weekly load stamp and category, over the rows each load read."""
    runtime.prepare(spark)
    return excel.excel_kpis_by_load(tables.sheet_rows(spark, data_dir))


def check_excel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workbook gate report over silver workbook orders."""
    runtime.prepare(spark)
    return quality.check_excel_orders(silver_excel_orders(spark, data_dir))


# ------------------------------------------------------------------ result SQL
# DuckDB SQL over ``sheet_rows``, used to test the queries above.
_STRIP = "trim({}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

CLEAN_EXCEL_ORDERS_SQL = f"""
SELECT {_STRIP.format('order_id')} AS order_id, {_STRIP.format('customer_name')} AS customer_name,
       {_STRIP.format('category')} AS category, amount,
       CAST(substr(order_date, 1, 10) AS DATE) AS order_date, {_STRIP.format('city')} AS city
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY ingested_at DESC, file_name DESC, sheet_row DESC) AS rn
      FROM sheet_rows)
WHERE rn = 1 AND amount > 0
"""

EXCEL_SALES_KPIS_SQL = f"""
SELECT category, count(*) AS total_orders, round(sum(amount), 2) AS total_sales,
       round(avg(amount), 2) AS avg_order_value, max(city COLLATE "C") AS top_city
FROM ({CLEAN_EXCEL_ORDERS_SQL}) GROUP BY category
"""

EXCEL_SALES_KPIS_RAW_SQL = """
SELECT category, count(*) AS total_orders, round(sum(amount), 2) AS total_sales,
       round(avg(amount), 2) AS avg_order_value, max(city COLLATE "C") AS top_city
FROM sheet_rows GROUP BY category
"""

CHECK_EXCEL_ORDERS_SQL = f"""
WITH s AS ({CLEAN_EXCEL_ORDERS_SQL})
SELECT 'unique_order_id' AS rule, count(*) AS failures, count(*) = 0 AS passed
FROM (SELECT order_id FROM s GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'positive_amount', count(*) FILTER (WHERE amount IS NULL OR amount <= 0),
       count(*) FILTER (WHERE amount IS NULL OR amount <= 0) = 0 FROM s
"""

EXCEL_KPIS_BY_LOAD_SQL = """
SELECT ingested_at AS load_stamp, category, count(*) AS total_orders, round(sum(amount), 2) AS total_sales,
       round(avg(amount), 2) AS avg_order_value, max(city COLLATE "C") AS top_city
FROM sheet_rows GROUP BY ingested_at, category
"""
