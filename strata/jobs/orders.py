"""Runnable order queries over a data folder holding the raw tables.

Each function takes ``(spark, data_dir)``, reads ``raw_orders``,
``order_deletes`` and ``table_snapshots`` from ``data_dir`` and returns a
DataFrame; nothing is collected except commit-log scalars.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import runtime
from strata.jobs.publish import publish
from strata.plans import history, orders, quality
from strata.sources import tables


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of bronze orders: committed appends minus committed deletes."""
    return history.current_rows(
        tables.raw_orders(spark, data_dir),
        tables.order_deletes(spark, data_dir),
        tables.table_snapshots(spark, data_dir),
    )


def current_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bronze orders, all columns as stored, excluding uncommitted writes."""
    runtime.prepare(spark)
    return bronze_orders(spark, data_dir)


def uncommitted_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze order rows from writes that never committed."""
    runtime.prepare(spark)
    return history.uncommitted_rows(tables.raw_orders(spark, data_dir), tables.table_snapshots(spark, data_dir))


def silver_orders(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None, *source: str) -> DataFrame:
    """Silver orders, with the bronze columns named in ``source`` beside them."""
    return orders.clean_orders(bronze_orders(spark, data_dir), runtime.run_time(now), *source)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders: latest delivery per order id, normalised, with a delivered flag.

    Full refresh of ``silver.orders_cleaned`` (fixed schema); returns its rows.
    """
    runtime.prepare(spark)
    return publish(spark, data_dir, "silver.orders_cleaned", lambda wh: silver_orders(spark, data_dir))


def sales_financial_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold financial KPIs per category from silver orders, by revenue (NULL last).

    Full refresh of ``gold.sales_financial_kpis`` (fixed schema); returns its rows.
    """
    runtime.prepare(spark)
    now = runtime.run_time()
    gold = publish(spark, data_dir, "gold.sales_financial_kpis",
                   lambda wh: orders.sales_financial_kpis(silver_orders(spark, data_dir, now), now))
    return gold.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def order_status_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses over their repeated deliveries."""
    runtime.prepare(spark)
    return orders.order_status_moves(bronze_orders(spark, data_dir))


def check_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders rule ``positive_amount``."""
    runtime.prepare(spark)
    return quality.check_positive_amounts(silver_orders(spark, data_dir))


def check_duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders rule ``unique_order_id``."""
    runtime.prepare(spark)
    return quality.check_duplicate_order_ids(silver_orders(spark, data_dir))


def orders_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver orders gate report.

    The report is returned whether or not it passes; ``gate_orders`` is the
    enforcing form that raises after the report is complete.
    """
    runtime.prepare(spark)
    return quality.orders_gate_report(silver_orders(spark, data_dir))


def gate_orders(spark: SparkSession, data_dir: str) -> list[dict]:
    """Evaluate the silver orders gate and raise ``QualityGateError`` when a rule fails."""
    return quality.enforce(orders_quality_gate(spark, data_dir), what="orders gate")


# ------------------------------------------------------------------ result SQL
# DuckDB SQL over the raw tables (views named after them), used to test the
# queries above.  ``upper_full`` is full Unicode upper-casing (registered by the
# tests); it only appears in statements of queries with run-time columns.
STRIP_SQL = "trim({}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

CURRENT_BRONZE_ORDERS_SQL = """
SELECT r.* FROM raw_orders r
WHERE EXISTS (SELECT 1 FROM table_snapshots s
              WHERE s.snapshot_id = r.snapshot_id AND s.table_name = 'bronze.orders')
  AND NOT EXISTS (SELECT 1 FROM order_deletes d JOIN table_snapshots s ON s.snapshot_id = d.snapshot_id
                  WHERE d.row_id = r.row_id AND s.table_name = 'bronze.orders' AND s.operation = 'delete')
"""

UNCOMMITTED_ORDER_ROWS_SQL = """
SELECT r.* FROM raw_orders r
WHERE NOT EXISTS (SELECT 1 FROM table_snapshots s
                  WHERE s.snapshot_id = r.snapshot_id AND s.table_name = 'bronze.orders')
"""

KEPT_ORDERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, row_id DESC) AS rn
  FROM ({CURRENT_BRONZE_ORDERS_SQL})) WHERE rn = 1
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, upper_full({STRIP_SQL.format('customer_name')}) AS customer_name,
       upper_full({STRIP_SQL.format('category')}) AS category, amount, payment_method, status,
       status IN ('COMPLETED', 'SHIPPED') AS is_delivered, order_timestamp
FROM ({KEPT_ORDERS_SQL})
"""

SALES_FINANCIAL_KPIS_SQL = f"""
SELECT category, count(*) AS total_orders, count(*) FILTER (WHERE is_delivered) AS successful_orders,
       round(sum(CASE WHEN is_delivered THEN amount ELSE 0.0 END), 2) AS total_revenue,
       round(avg(CASE WHEN is_delivered THEN amount END), 2) AS avg_order_value
FROM ({CLEAN_ORDERS_SQL}) GROUP BY category
"""

CHECK_POSITIVE_AMOUNTS_SQL = f"""
SELECT 'positive_amount' AS rule, count(*) FILTER (WHERE amount <= 0) AS failures,
       count(*) FILTER (WHERE amount <= 0) = 0 AS passed
FROM ({KEPT_ORDERS_SQL})
"""

CHECK_DUPLICATE_ORDER_IDS_SQL = f"""
SELECT 'unique_order_id' AS rule, count(*) AS failures, count(*) = 0 AS passed
FROM (SELECT order_id FROM ({KEPT_ORDERS_SQL}) GROUP BY order_id HAVING count(*) > 1)
"""

ORDERS_QUALITY_GATE_SQL = f"""
{CHECK_POSITIVE_AMOUNTS_SQL} UNION ALL {CHECK_DUPLICATE_ORDER_IDS_SQL}
"""

ORDER_STATUS_MOVES_SQL = f"""
WITH deliveries AS (
  SELECT order_id, ingested_at, upper_full({STRIP_SQL.format('arg_max(status, row_id)')}) AS status
  FROM ({CURRENT_BRONZE_ORDERS_SQL}) WHERE order_id IS NOT NULL AND status IS NOT NULL GROUP BY ALL),
stays AS (
  SELECT * FROM (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY ingested_at) AS before FROM deliveries)
  WHERE before IS DISTINCT FROM status),
moves AS (
  SELECT order_id, before AS from_status, status AS to_status,
         (epoch_us(ingested_at) - epoch_us(lag(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at))) / 3.6e9 AS hours
  FROM stays)
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT order_id) AS orders, avg(hours) AS avg_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL
"""
