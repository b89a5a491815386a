"""Order jobs that write: delete and restore commits, the recovery drill, the
daily orders run and the incremental silver merge.

Each runnable form opens a fresh warehouse under the shared folder whose
``bronze.orders`` sits on the given raw logs (``raw_orders``, ``order_deletes``,
``table_snapshots``) as read-only base: new commits go to the warehouse's own
log folders, so the input is never copied or modified.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import runtime, schemas
from strata.operators.sizing import broadcast_if_small
from strata.plans import history, orders, quality
from strata.sources import order_batch
from strata.jobs.publish import open_warehouse
from strata.warehouse.store import Warehouse

ORDERS = history.ORDERS_TABLE
SILVER_ORDERS = "silver.orders_cleaned"
GOLD_KPIS = "gold.sales_financial_kpis"


def _measure(rows: DataFrame) -> tuple[int, float | None]:
    got = history.measure(rows).collect()[0]
    return int(got["order_count"]), got["total_amount"]


# --------------------------------------------------------------------- deletes
def delete_category(wh: Warehouse, category: str, now: _dt.datetime) -> dict:
    """Delete current bronze orders whose category is exactly ``category`` as one commit."""
    return wh.history(ORDERS).delete_where(F.col("category") == F.lit(category), now)


def delete_orders_where(spark: SparkSession, data_dir: str, category: str = "Audio & Video") -> DataFrame:
    """Delete one category's current bronze orders; report deleted and remaining rows."""
    wh = open_warehouse(spark, data_dir, "delete-orders")
    commit = delete_category(wh, category, runtime.run_time())
    remaining = wh.history(ORDERS).current().count()
    return spark.createDataFrame(
        [(int(commit["deleted_rows"]), int(remaining))], "deleted_rows bigint, remaining_rows bigint"
    )


# -------------------------------------------------------------------- restores
def restore_where(wh: Warehouse, snapshot_id: int, predicate: Column, now: _dt.datetime) -> dict:
    """Append the rows of ``snapshot_id`` matching ``predicate`` with their original values.

    A plain append, not a rollback: later rows stay, and restoring twice
    duplicates rows.
    """
    table = wh.history(ORDERS)
    rows = table.as_of(snapshot_id).filter(F.coalesce(predicate, F.lit(False)))
    return table.append(rows, now)


def committed_rows_of(wh: Warehouse, snapshot_id: int) -> DataFrame:
    """The business rows written by one commit of bronze orders."""
    rows = wh.history(ORDERS).rows().filter(F.col("snapshot_id") == F.lit(snapshot_id))
    return rows.select(*schemas.BRONZE_ORDERS.fieldNames())


def restore_deleted_orders(spark: SparkSession, data_dir: str, category: str = "Outdoor Gear") -> DataFrame:
    """Restore what the latest delete removed (matching ``category``) from the snapshot before it."""
    wh = open_warehouse(spark, data_dir, "restore-orders")
    _, parent = history.latest_delete(wh.history(ORDERS).commits())
    commit = restore_where(wh, parent, F.col("category") == F.lit(category), runtime.run_time())
    return committed_rows_of(wh, commit["snapshot_id"])


def recovery_reconciliation(spark: SparkSession, data_dir: str, category: str = "Audio & Video") -> DataFrame:
    """Measure bronze orders before a delete, after it, as of the prior snapshot and after the restore."""
    wh = open_warehouse(spark, data_dir, "recovery")
    table = wh.history(ORDERS)
    now = runtime.run_time()
    steps = [(1, "before_delete", *_measure(table.current()))]
    commit = delete_category(wh, category, now)
    steps.append((2, "after_delete", *_measure(table.current())))
    before = commit["parent_id"]
    steps.append((3, "as_of_before_delete", *_measure(table.as_of(before))))
    restore_where(wh, before, F.col("category") == F.lit(category), now)
    steps.append((4, "after_restore", *_measure(table.current())))
    return spark.createDataFrame(steps, "step int, step_name string, order_count bigint, total_amount double")


# ------------------------------------------------------------ daily orders run
def run_orders_elt(wh: Warehouse, now: _dt.datetime) -> list[dict]:
    """Rebuild silver from current bronze, gate it, publish gold only when the gate passes.

    Raises ``QualityGateError`` after silver is written when a rule fails; gold
    then keeps its previous rows.  Rerunning on the same bronze converges to the
    same silver, report and gold.
    """
    bronze = wh.history(ORDERS).current()
    wh.full_refresh(SILVER_ORDERS, orders.clean_orders(bronze, now))
    silver = wh.read(SILVER_ORDERS)
    report = quality.enforce(quality.orders_gate_report(silver), what="orders gate")
    wh.full_refresh(GOLD_KPIS, orders.sales_financial_kpis(silver, now))
    return report


def orders_elt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily orders job on a fresh warehouse and return its gate report.

    When the gate fails the run has raised after writing silver and gold holds
    no rows; the report shows which rule failed.
    """
    wh = open_warehouse(spark, data_dir, "orders-elt")
    try:
        run_orders_elt(wh, runtime.run_time())
    except quality.QualityGateError:
        pass
    return quality.orders_gate_report(wh.read(SILVER_ORDERS))


# ---------------------------------------------------------- incremental merge
def upsert_silver_orders(wh: Warehouse, batch_snapshot: int, now: _dt.datetime) -> None:
    """Merge the bronze batch written by ``batch_snapshot`` into silver orders.

    Keys of the batch get the row the silver rule keeps among all rows as of
    that snapshot (new or existing); other keys keep their rows, stamps and
    files.  The row log is scanned once and cut down to the batch's keys (a
    size-checked broadcast semi join, NULL id included), so only their rows are
    ranked and written.
    """
    table = wh.history(ORDERS)
    batch = table.rows([batch_snapshot]).filter(F.col("snapshot_id") == F.lit(batch_snapshot))
    keys = broadcast_if_small(batch.select(F.col("order_id").alias("_k")).distinct())
    rows = table.as_of(batch_snapshot)
    changed = rows.join(keys, rows["order_id"].eqNullSafe(keys["_k"]), "left_semi")
    wh.merge(SILVER_ORDERS, "order_id", orders.clean_orders(changed, now))


def upsert_orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver as of the parent of the latest commit, then merge the latest batch into it."""
    wh = open_warehouse(spark, data_dir, "upsert-orders")
    latest, parent = wh.history(ORDERS).latest()
    if parent is not None:
        wh.full_refresh(SILVER_ORDERS, orders.clean_orders(wh.history(ORDERS).as_of(parent), runtime.run_time()))
    upsert_silver_orders(wh, latest, runtime.run_time())
    return wh.read(SILVER_ORDERS)


# ------------------------------------------------------------------ DDL + listing
def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three layers and nine tables; list them with their current row counts."""
    wh = open_warehouse(spark, data_dir, "ensure-tables")
    listing = wh.ensure_tables()
    counts = [(f"{layer}.{name}", wh.read(f"{layer}.{name}").count())
              for layer, name in [(r["layer"], r["table_name"]) for r in listing.collect()]]
    sizes = spark.createDataFrame(counts, "qualified string, row_count bigint")
    return (
        listing.withColumn("qualified", F.concat_ws(".", "layer", "table_name"))
        .join(sizes, "qualified", "left")
        .drop("qualified", "location")
        .orderBy("layer", "table_name")
    )



# --------------------------------------------------------------- batch loads
def append_order_batch(wh: Warehouse, path: str, now: _dt.datetime) -> dict:
    """Append a landed JSON-lines batch to bronze orders as one new commit.

    The rows are written under the new snapshot's own folder and the commit row
    is appended last, so a write that fails before its commit leaves the table
    unchanged and a rerun is safe.
    """
    rows = order_batch.stamp_batch(order_batch.read_order_batch(wh.spark, path), now)
    return wh.history(ORDERS).append(rows, now)


def run_orders_pipeline(wh: Warehouse, batch_path: str, now: _dt.datetime) -> list[dict]:
    """The whole daily orders job: append the landed batch, then rebuild, gate and publish.

    Raises ``QualityGateError`` (after silver is written) when a rule fails.
    """
    append_order_batch(wh, batch_path, now)
    return run_orders_elt(wh, now)


def ingest_order_batch(spark: SparkSession, data_dir: str, batch_path: str) -> DataFrame:
    """Append the batch at ``batch_path`` to bronze orders; return the appended rows."""
    wh = open_warehouse(spark, data_dir, "order-batch")
    commit = append_order_batch(wh, batch_path, runtime.run_time())
    return committed_rows_of(wh, commit["snapshot_id"])


# ------------------------------------------------------------------ result SQL
# DuckDB SQL over the raw tables for the jobs above whose results SQL can state.
def _result_sql() -> dict[str, str]:
    from strata.jobs.history import rows_as_of_sql
    from strata.jobs.orders import CURRENT_BRONZE_ORDERS_SQL, ORDERS_QUALITY_GATE_SQL

    commits = "SELECT * FROM table_snapshots WHERE table_name = 'bronze.orders'"
    latest_delete_parent_seq = f"""
SELECT sequence_number FROM ({commits}) WHERE snapshot_id =
  (SELECT parent_id FROM ({commits}) WHERE operation = 'delete' ORDER BY sequence_number DESC LIMIT 1)
"""
    latest_seq = f"SELECT max(sequence_number) FROM ({commits})"
    business = ", ".join(schemas.BRONZE_ORDERS.fieldNames())
    deleted = "category = 'Audio & Video'"
    return {
        "delete": f"""
SELECT count(*) FILTER (WHERE {deleted}) AS deleted_rows,
       count(*) FILTER (WHERE NOT coalesce({deleted}, false)) AS remaining_rows
FROM ({CURRENT_BRONZE_ORDERS_SQL})
""",
        "restore": f"""
SELECT {business} FROM ({rows_as_of_sql(latest_delete_parent_seq)}) WHERE category = 'Outdoor Gear'
""",
        "recovery": f"""
WITH cur AS ({CURRENT_BRONZE_ORDERS_SQL}),
before AS ({rows_as_of_sql(latest_seq)}),
steps AS (
  SELECT 1 AS step, 'before_delete' AS step_name, amount FROM cur
  UNION ALL SELECT 2, 'after_delete', amount FROM cur WHERE NOT coalesce({deleted}, false)
  UNION ALL SELECT 3, 'as_of_before_delete', amount FROM before
  UNION ALL SELECT 4, 'after_restore', amount FROM cur WHERE NOT coalesce({deleted}, false)
  UNION ALL SELECT 4, 'after_restore', amount FROM before WHERE {deleted})
SELECT CAST(step AS INTEGER) AS step, step_name, count(*) AS order_count, round(sum(amount), 2) AS total_amount
FROM steps GROUP BY step, step_name
""",
        "elt": ORDERS_QUALITY_GATE_SQL,
    }


_SQL = _result_sql()
DELETE_ORDERS_WHERE_SQL = _SQL["delete"]
RESTORE_DELETED_ORDERS_SQL = _SQL["restore"]
RECOVERY_RECONCILIATION_SQL = _SQL["recovery"]
ORDERS_ELT_RUN_SQL = _SQL["elt"]
