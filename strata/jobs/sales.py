"""Runnable sales reports: months over both order sources, and customer retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import runtime
from strata.jobs.excel import CLEAN_EXCEL_ORDERS_SQL, silver_excel_orders
from strata.jobs.orders import CLEAN_ORDERS_SQL, KEPT_ORDERS_SQL, STRIP_SQL, silver_orders
from strata.plans import sales


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per category, delivered online orders and workbook orders side by side."""
    runtime.prepare(spark)
    return sales.monthly_sales(silver_orders(spark, data_dir), silver_excel_orders(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer retention by the month of the first delivered order."""
    runtime.prepare(spark)
    return sales.customer_cohorts(silver_orders(spark, data_dir, None, "customer_email"))


# DuckDB SQL over the raw tables, used to test the reports above.
MONTHLY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, upper_full({STRIP_SQL.format('category')}) AS category, channel,
       count(*) AS total_orders, CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_sales
FROM (SELECT CAST(order_timestamp AS DATE) AS day, category, 'online' AS channel, amount
      FROM ({CLEAN_ORDERS_SQL}) WHERE is_delivered
      UNION ALL
      SELECT order_date, category, 'workbook', amount FROM ({CLEAN_EXCEL_ORDERS_SQL}))
GROUP BY ALL
"""

CUSTOMER_COHORTS_SQL = f"""
WITH bought AS (
  SELECT lower({STRIP_SQL.format('customer_email')}) AS customer, date_trunc('month', order_timestamp) AS month, amount
  FROM ({KEPT_ORDERS_SQL})
  WHERE status IN ('COMPLETED', 'SHIPPED') AND order_timestamp IS NOT NULL AND {STRIP_SQL.format('customer_email')} != ''),
first_bought AS (SELECT customer, min(month) AS cohort_month FROM bought GROUP BY customer),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first_bought GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer) AS active_customers,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM bought JOIN first_bought USING (customer) JOIN sizes USING (cohort_month) GROUP BY ALL
"""
