"""Silver and gold order models.

* ``clean_orders``: the latest delivery of each order id, names and categories
  normalised, with a delivered flag.
* ``sales_financial_kpis``: per category, all orders, delivered orders,
  delivered revenue and average delivered order value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import round_money, stamp, upper_stripped
from strata.operators.dedup import latest_per_key

# Statuses that count as delivered; compared as exact text.
DELIVERED_STATUSES = ("COMPLETED", "SHIPPED")

SILVER_COLUMNS = (
    "order_id", "customer_name", "category", "amount", "payment_method", "status",
    "is_delivered", "order_timestamp", "transformed_at",
)


def latest_orders(bronze: DataFrame) -> DataFrame:
    """The kept bronze row of each order id: greatest ``ingested_at``, then ``row_id``.

    Ids are exact text (case and spaces count); NULL ids form one group.
    """
    return latest_per_key(
        bronze, ["order_id"], [F.col("ingested_at").desc_nulls_last(), F.col("row_id").desc_nulls_last()]
    )


def silver_projection(kept: DataFrame, transformed_at, *source: str) -> DataFrame:
    """Normalise a kept bronze row into the silver layout, followed by its columns named in ``source``."""
    return kept.select(
        "order_id",
        upper_stripped("customer_name").alias("customer_name"),
        upper_stripped("category").alias("category"),
        "amount",
        "payment_method",
        "status",
        F.col("status").isin(*DELIVERED_STATUSES).alias("is_delivered"),
        "order_timestamp",
        transformed_at.alias("transformed_at"),
        *source,
    )


def clean_orders(bronze: DataFrame, now: _dt.datetime, *source: str) -> DataFrame:
    """Silver orders from current bronze rows (which carry ``row_id`` and ``ingested_at``).

    ``source`` names bronze columns to keep beside them, such as the row's key.
    """
    return silver_projection(latest_orders(bronze), stamp(now), *source)


def order_status_moves(bronze: DataFrame) -> DataFrame:
    """How orders move between statuses over their deliveries: per pair, moves, orders and mean hours.

    Rows of an order with one load stamp are one delivery, of which the last row
    counts.  Deliveries in a row with the same status form a stay, and every step
    to the order's next stay is a move, also back to an old status when an old
    version is replayed late.  Time runs from the first delivery of a stay to that
    of the next.  Rows without an id or a status are left out; case and padding of
    the status don't matter.
    """
    deliveries = (
        bronze.where("order_id IS NOT NULL AND status IS NOT NULL")
        .groupBy("order_id", "ingested_at")
        .agg(upper_stripped(F.max_by("status", "row_id")).alias("status"))
    )
    in_time = Window.partitionBy("order_id").orderBy("ingested_at")
    stays = deliveries.withColumn("_before", F.lag("status").over(in_time)).where("_before IS NULL OR _before != status")
    micros = F.unix_micros("ingested_at")
    moves = stays.select(
        "order_id", F.col("_before").alias("from_status"), F.col("status").alias("to_status"),
        ((micros - F.lag(micros).over(in_time)) / 3.6e9).alias("hours"),
    ).where("from_status IS NOT NULL")
    # Summed per order first: its rows are already together, and the orders need no distinct count.
    per_order = moves.groupBy("order_id", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("moves"), F.sum("hours").alias("hours"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("orders"), (F.sum("hours") / F.sum("moves")).alias("avg_hours"))


def kpi_aggregates():
    """The four KPI aggregates over silver order rows."""
    delivered = F.col("is_delivered")
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(delivered).alias("successful_orders"),
        round_money(F.sum(F.when(delivered, F.col("amount")).otherwise(F.lit(0.0)))).alias(
            "total_revenue"
        ),
        round_money(F.avg(F.when(delivered, F.col("amount")))).alias("avg_order_value"),
    ]


def sales_financial_kpis(silver: DataFrame, now: _dt.datetime) -> DataFrame:
    """Gold KPIs per category, ordered by revenue (NULL last)."""
    return (
        silver.groupBy("category")
        .agg(*kpi_aggregates())
        .withColumn("last_calculated_at", stamp(now))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )
