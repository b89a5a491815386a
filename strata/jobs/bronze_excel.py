"""Workbook jobs that write: folder loads into bronze, the two workbook runs, and
the city-partitioned silver table.

The workbook jobs take the folder of landed ``.xlsx`` files to load and run on
a fresh warehouse; ``excel_silver_by_city`` reads ``sheet_rows`` as bronze.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata import runtime, schemas
from strata.plans import excel, history, quality
from strata.sources import tables, workbooks
from strata.warehouse.store import Warehouse

BRONZE_EXCEL = history.EXCEL_TABLE
SILVER_EXCEL = "silver.excel_orders_cleaned"
GOLD_EXCEL = "gold.excel_sales_kpis"


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    runtime.prepare(spark)
    return Warehouse(spark, runtime.new_run_dir(spark, label))


def load_workbooks(wh: Warehouse, folder: str, now: _dt.datetime) -> list[dict]:
    """Full refresh of bronze workbook orders from every workbook of ``folder``.

    Recorded as a delete commit that empties the table and an append commit.
    """
    rows = workbooks.ingest_workbooks(wh.spark, folder, now)
    return wh.history(BRONZE_EXCEL).reload(rows, now)


def run_excel_raw(wh: Warehouse, folder: str, now: _dt.datetime) -> None:
    """Default workbook run: reload bronze, publish KPIs straight from bronze."""
    load_workbooks(wh, folder, now)
    wh.full_refresh(GOLD_EXCEL, excel.excel_sales_kpis_raw(wh.read(BRONZE_EXCEL), now))


def run_excel_clean(wh: Warehouse, folder: str, now: _dt.datetime) -> list[dict]:
    """Four-step workbook run: reload bronze, clean into silver, gate, publish gold.

    Raises ``QualityGateError`` after silver is written when a rule fails;
    gold then keeps its previous rows.
    """
    load_workbooks(wh, folder, now)
    wh.full_refresh(SILVER_EXCEL, excel.clean_excel_orders(wh.read(BRONZE_EXCEL), now))
    silver = wh.read(SILVER_EXCEL)
    report = quality.enforce(quality.check_excel_orders(silver), what="workbook gate")
    wh.full_refresh(GOLD_EXCEL, excel.excel_sales_kpis(silver, now))
    return report


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Load a workbook folder into bronze on a fresh warehouse; return the loaded rows."""
    wh = fresh_warehouse(spark, "ingest-workbooks")
    load_workbooks(wh, folder, runtime.run_time())
    return wh.read(BRONZE_EXCEL).select(*schemas.BRONZE_EXCEL_ORDERS.fieldNames())


def excel_raw_run(spark: SparkSession, folder: str) -> DataFrame:
    """The default workbook run on a fresh warehouse; returns the gold rows."""
    wh = fresh_warehouse(spark, "excel-raw")
    run_excel_raw(wh, folder, runtime.run_time())
    return wh.read(GOLD_EXCEL)


def excel_clean_run(spark: SparkSession, folder: str) -> DataFrame:
    """The four-step workbook run on a fresh warehouse; returns the gate report over silver."""
    wh = fresh_warehouse(spark, "excel-clean")
    try:
        run_excel_clean(wh, folder, runtime.run_time())
    except quality.QualityGateError:
        pass
    return quality.check_excel_orders(wh.read(SILVER_EXCEL))


def excel_silver_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver workbook orders partitioned by city and read them back."""
    wh = fresh_warehouse(spark, "excel-by-city")
    silver = excel.clean_excel_orders(tables.sheet_rows(spark, data_dir), runtime.run_time())
    wh.write_partitioned(SILVER_EXCEL, silver, ["city"])
    return wh.read_partitioned(SILVER_EXCEL)
