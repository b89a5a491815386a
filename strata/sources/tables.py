"""Readers for the raw input tables, each with its fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.runtime import table_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table (``raw_orders``, ``sheet_rows``, ...) from ``data_dir``.

    The schema is fixed, so the scan never infers types and column pruning and
    filter pushdown reach the Parquet reader.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(data_dir, name))


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_orders")


def order_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "order_deletes")


def table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "table_snapshots")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sheet_rows")


def raw_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_users")


def user_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "user_payloads")


def access_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "access_rules")


def access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "access_requests")


def excel_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "excel_order_log")


def access_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "access_arrivals")
