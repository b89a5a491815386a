"""Sales over both order sources, and how customers of the online shop come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import lower_stripped, round_money, upper_stripped


def monthly_sales(silver_orders: DataFrame, silver_excel: DataFrame) -> DataFrame:
    """Orders and sales per calendar month, category and channel.

    Delivered orders are the channel ``online`` and count by order time in UTC,
    workbook orders are ``workbook`` and count by order date.  A missing month or
    category is a group of its own.  Amounts are summed as decimals, so the result
    does not depend on the order of the rows.
    """
    channels = {
        "online": silver_orders.where("is_delivered").withColumn("day", F.to_date("order_timestamp")),
        "workbook": silver_excel.withColumn("day", F.col("order_date")),
    }
    sales = reduce(DataFrame.unionByName, (
        rows.select(F.trunc("day", "month").alias("month"), upper_stripped("category").alias("category"),
                    F.lit(channel).alias("channel"), F.col("amount").cast("decimal(38,6)").alias("amount"))
        for channel, rows in channels.items()))
    return sales.groupBy("month", "category", "channel").agg(
        F.count(F.lit(1)).alias("total_orders"), round_money(F.sum("amount")).cast("double").alias("total_sales"))


def customer_cohorts(silver_orders: DataFrame) -> DataFrame:
    """Customers by the month of their first delivered order: how many bought again in each later month, and for how much.

    ``silver_orders`` carries ``customer_email``, which names a customer whatever its
    case and padding.  Orders without an email or a time are left out.  Months
    without any order of a cohort have no row; a month whose amounts are all missing
    has no revenue.
    """
    bought = silver_orders.where("is_delivered AND order_timestamp IS NOT NULL").select(
        lower_stripped("customer_email").alias("customer"), F.trunc("order_timestamp", "month").alias("month"),
        F.col("amount").cast("decimal(38,6)").alias("amount")).where("customer != ''")
    # Summed per customer and month first, so an account with very many orders is a few rows from here on.
    months = bought.groupBy("customer", "month").agg(F.sum("amount").alias("amount"))
    months = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), round_money(F.sum("amount")).cast("double").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "revenue")
