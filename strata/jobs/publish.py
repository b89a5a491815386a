"""Materialise a model into a fresh warehouse and return the table as written.

Runnable model jobs write their table (full refresh or replace, as the model's
table demands) and hand back the rows read from it, so what a caller sees is
what the table holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata import runtime
from strata.plans import history
from strata.runtime import table_path
from strata.warehouse.store import HistoryBase, Warehouse


def open_warehouse(spark: SparkSession, data_dir: str, label: str, root: str | None = None) -> Warehouse:
    """A warehouse whose bronze tables sit on the raw tables of ``data_dir``.

    ``root`` names a warehouse that runs share; without it a fresh one is made.
    """
    runtime.prepare(spark)
    base = HistoryBase(
        rows=table_path(data_dir, "raw_orders"),
        deletes=table_path(data_dir, "order_deletes"),
        commits=table_path(data_dir, "table_snapshots"),
    )
    return Warehouse(
        spark,
        root or runtime.new_run_dir(spark, label),
        history_bases={history.ORDERS_TABLE: base},
        table_bases={"bronze.raw_users": table_path(data_dir, "raw_users")},
    )


def publish(spark: SparkSession, data_dir: str, table: str, build: Callable[[Warehouse], DataFrame],
            replace: bool = False) -> DataFrame:
    """Write ``build(warehouse)`` to ``table`` (full refresh, or replace) and read it back."""
    wh = open_warehouse(spark, data_dir, table.replace(".", "-"))
    df = build(wh)
    if replace:
        wh.replace(table, df)
    else:
        wh.full_refresh(table, df)
    return wh.read(table)
