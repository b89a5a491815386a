"""Silver and gold models of the workbook orders.

* ``clean_excel_orders``: latest row per raw order id, kept only with a positive
  amount, text trimmed and the order date typed.  Ranking comes before the
  amount filter and before trimming, so a bad newest row drops the order and
  ``" A"``/``"A"`` both survive as ``A``.
* ``excel_sales_kpis``: per category, order count, sales, average order value and
  the alphabetically last city (not the best-selling one).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_order_date, round_money, stamp, strip_ws
from strata.operators.dedup import latest_per_key


def latest_sheet_rows(bronze: DataFrame) -> DataFrame:
    """The first-ranked bronze row per raw order id: newest load, then file, then sheet row."""
    return latest_per_key(
        bronze,
        ["order_id"],
        [
            F.col("ingested_at").desc_nulls_last(),
            F.col("file_name").desc_nulls_last(),
            F.col("sheet_row").desc_nulls_last(),
        ],
    )


def clean_excel_orders(bronze: DataFrame, now: _dt.datetime, *source: str) -> DataFrame:
    """Silver workbook orders from bronze workbook rows.

    ``source`` names bronze columns to keep beside them, such as file and sheet row.
    """
    kept = latest_sheet_rows(bronze).filter(F.col("amount") > 0)
    return kept.select(
        strip_ws("order_id").alias("order_id"),
        strip_ws("customer_name").alias("customer_name"),
        strip_ws("category").alias("category"),
        "amount",
        parse_order_date(F.col("order_date")).alias("order_date"),
        strip_ws("city").alias("city"),
        stamp(now).alias("processed_at"),
        *source,
    )


def excel_sales_kpis(orders: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per category: count, rounded sum and mean of amount, greatest city.

    Applied to silver rows this is the gold model; applied to bronze rows it is
    the KPI table the default workbook job publishes, where padded categories,
    repeated ids and bad amounts all count.
    """
    return (
        orders.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            round_money(F.sum("amount")).alias("total_sales"),
            round_money(F.avg("amount")).alias("avg_order_value"),
            F.max("city").alias("top_city"),
        )
        .withColumn("calculated_at", stamp(now))
    )


def excel_sales_kpis_raw(bronze: DataFrame, now: _dt.datetime) -> DataFrame:
    """Workbook KPIs straight from bronze: no deduplication, trimming or amount filter."""
    return excel_sales_kpis(bronze, now)


def excel_kpis_by_load(bronze: DataFrame) -> DataFrame:
    """Raw-bronze KPIs per weekly load stamp and category: the rows each load read, measured
    as the default workbook job measures bronze.

    One grouped aggregation over all loads; no run-time column.
    """
    return bronze.groupBy("ingested_at", "category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_money(F.sum("amount")).alias("total_sales"),
        round_money(F.avg("amount")).alias("avg_order_value"),
        F.max("city").alias("top_city"),
    ).withColumnRenamed("ingested_at", "load_stamp")
