"""Runnable history queries: commit listing, time travel, change and loss audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import runtime
from strata.plans import history, orders, snapshots
from strata.operators.sizing import broadcast_if_small
from strata.sources import tables
from strata.jobs.orders import STRIP_SQL

# The nine business columns that identify a bronze order row's content.
ORDER_TUPLE = (
    "order_id", "customer_name", "customer_email", "category", "amount", "payment_method",
    "status", "order_timestamp", "ingested_at",
)


def _logs(spark: SparkSession, data_dir: str):
    return (
        tables.raw_orders(spark, data_dir),
        tables.order_deletes(spark, data_dir),
        tables.table_snapshots(spark, data_dir),
    )


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit history of both bronze tables, newest first per table."""
    runtime.prepare(spark)
    return history.list_snapshots(tables.table_snapshots(spark, data_dir))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent commits of each bronze table."""
    runtime.prepare(spark)
    return history.latest_snapshots(tables.table_snapshots(spark, data_dir), k=5)


def read_orders_as_of(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Bronze orders as of a snapshot; by default the state just before the first delete."""
    runtime.prepare(spark)
    rows, deletes, snaps = _logs(spark, data_dir)
    if snapshot_id is None:
        snapshot_id = history.earliest_delete_parent(snaps)
    return history.rows_as_of(rows, deletes, snaps, snapshot_id)


def snapshot_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze orders commit: rows added, deleted, and the table's size as of it."""
    runtime.prepare(spark)
    return history.snapshot_summaries(*_logs(spark, data_dir))


def orders_changes_between(spark: SparkSession, data_dir: str, from_snapshot: int | None = None,
                           to_snapshot: int | None = None) -> DataFrame:
    """Rows added or removed between two snapshots (default: before the first delete, and latest)."""
    runtime.prepare(spark)
    rows, deletes, snaps = _logs(spark, data_dir)
    if from_snapshot is None:
        from_snapshot = history.earliest_delete_parent(snaps)
    if to_snapshot is None:
        to_snapshot = history.latest_snapshot(snaps)[0]
    return history.changes_between(rows, deletes, snaps, from_snapshot, to_snapshot)


def deleted_orders_not_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deleted row contents with fewer copies in the current table than were deleted.

    One left join of the row log with the delete log (a single shuffle by
    ``row_id``) tags every row as deleted and/or current; a grouped count per
    content tuple (NULL equals NULL in grouping) then compares the two.
    """
    runtime.prepare(spark)
    rows, deletes, snaps = _logs(spark, data_dir)
    committed = broadcast_if_small(history.table_commits(snaps).select(
        "snapshot_id", F.lit(True).alias("_committed")))
    delete_commits = broadcast_if_small(history.table_commits(snaps).filter(F.col("operation") == "delete").select(
        F.col("snapshot_id").alias("_del_snapshot"), F.lit(True).alias("_by_delete_commit")))
    removed = (
        deletes.join(delete_commits, deletes["snapshot_id"] == delete_commits["_del_snapshot"], "left")
        .groupBy("row_id")
        .agg(F.lit(True).alias("_in_deletes"),
             F.max(F.coalesce("_by_delete_commit", F.lit(False))).alias("_removed"))
    )
    tagged = rows.join(committed, "snapshot_id", "left").join(broadcast_if_small(removed), "row_id", "left")
    is_deleted = F.coalesce(F.col("_in_deletes"), F.lit(False))
    is_current = F.coalesce(F.col("_committed"), F.lit(False)) & ~F.coalesce(F.col("_removed"), F.lit(False))
    counts = tagged.filter(is_deleted | is_current).groupBy(*ORDER_TUPLE).agg(
        F.count_if(is_deleted).alias("_d"), F.count_if(is_current).alias("_c")
    )
    return counts.filter(F.col("_d") > F.col("_c")).select(
        *ORDER_TUPLE, (F.col("_d") - F.col("_c")).cast("bigint").alias("missing_copies")
    )


def sales_kpis_as_of(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Gold KPIs computed through silver from bronze as of a snapshot."""
    runtime.prepare(spark)
    now = runtime.run_time()
    past = read_orders_as_of(spark, data_dir, snapshot_id)
    return orders.sales_financial_kpis(orders.clean_orders(past, now), now)


def sales_kpis_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category gold KPIs as of every bronze orders commit."""
    runtime.prepare(spark)
    return snapshots.sales_kpis_by_snapshot(*_logs(spark, data_dir))


def orders_gate_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver orders gate as the daily job would have evaluated it at every commit."""
    runtime.prepare(spark)
    return snapshots.orders_gate_by_snapshot(*_logs(spark, data_dir))


def excel_orders_as_of(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Bronze workbook orders as of a reload commit; by default the last one before the latest delete."""
    runtime.prepare(spark)
    snaps = tables.table_snapshots(spark, data_dir)
    if snapshot_id is None:
        snapshot_id = history.before_latest_delete(snaps)
    return history.rows_of(tables.excel_order_log(spark, data_dir), history.reload_snapshots(snaps, snapshot_id))


def sheet_load_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook reload: rows loaded and bad amounts, for the whole reload and for each file."""
    runtime.prepare(spark)
    return history.reload_summaries(tables.excel_order_log(spark, data_dir), tables.table_snapshots(spark, data_dir))


# ------------------------------------------------------------------ result SQL
# DuckDB SQL over the raw tables, used to test the queries above.
_ORDER_COMMITS_SQL = "SELECT * FROM table_snapshots WHERE table_name = 'bronze.orders'"
_FIRST_DELETE_PARENT_SQL = f"""
(SELECT parent_id FROM ({_ORDER_COMMITS_SQL}) WHERE operation = 'delete' ORDER BY sequence_number LIMIT 1)
"""


def rows_as_of_sql(seq_sql: str) -> str:
    """Bronze orders as of the commit whose sequence number ``seq_sql`` yields."""
    return f"""
SELECT r.* FROM raw_orders r JOIN ({_ORDER_COMMITS_SQL}) c ON c.snapshot_id = r.snapshot_id
WHERE c.sequence_number <= ({seq_sql})
  AND NOT EXISTS (SELECT 1 FROM order_deletes d JOIN ({_ORDER_COMMITS_SQL}) s ON s.snapshot_id = d.snapshot_id
                  WHERE d.row_id = r.row_id AND s.sequence_number <= ({seq_sql}))
"""


_FIRST_DELETE_PARENT_SEQ_SQL = (
    f"SELECT sequence_number FROM ({_ORDER_COMMITS_SQL}) WHERE snapshot_id = {_FIRST_DELETE_PARENT_SQL}"
)
_LATEST_SEQ_SQL = f"SELECT max(sequence_number) FROM ({_ORDER_COMMITS_SQL})"

LIST_SNAPSHOTS_SQL = """
SELECT table_name, snapshot_id, committed_at, operation FROM table_snapshots
WHERE table_name IN ('bronze.orders', 'bronze.excel_orders')
ORDER BY table_name, committed_at DESC, sequence_number DESC
"""

LATEST_SNAPSHOTS_SQL = """
SELECT table_name, CAST(recency_rank AS INTEGER) AS recency_rank, snapshot_id, committed_at, operation FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, sequence_number DESC)
         AS recency_rank
  FROM table_snapshots WHERE table_name IN ('bronze.orders', 'bronze.excel_orders'))
WHERE recency_rank <= 5
"""

READ_ORDERS_AS_OF_SQL = rows_as_of_sql(_FIRST_DELETE_PARENT_SEQ_SQL)

SNAPSHOT_SUMMARIES_SQL = f"""
SELECT oc.snapshot_id, oc.sequence_number, oc.committed_at, oc.operation,
  (SELECT count(*) FROM raw_orders r WHERE r.snapshot_id = oc.snapshot_id) AS added_rows,
  (SELECT count(*) FROM order_deletes d WHERE d.snapshot_id = oc.snapshot_id) AS deleted_rows,
  (SELECT count(*) FROM ({rows_as_of_sql('oc.sequence_number')})) AS total_rows,
  (SELECT round(sum(amount), 2) FROM ({rows_as_of_sql('oc.sequence_number')})) AS total_amount
FROM ({_ORDER_COMMITS_SQL}) oc
"""

ORDERS_CHANGES_BETWEEN_SQL = f"""
WITH a AS ({rows_as_of_sql(_FIRST_DELETE_PARENT_SEQ_SQL)}), b AS ({rows_as_of_sql(_LATEST_SEQ_SQL)})
SELECT 'added' AS change, * FROM b WHERE row_id NOT IN (SELECT row_id FROM a)
UNION ALL
SELECT 'removed' AS change, * FROM a WHERE row_id NOT IN (SELECT row_id FROM b)
"""

DELETED_ORDERS_NOT_RESTORED_SQL = """
WITH cur AS (
  SELECT r.* FROM raw_orders r
  WHERE EXISTS (SELECT 1 FROM table_snapshots s
                WHERE s.snapshot_id = r.snapshot_id AND s.table_name = 'bronze.orders')
    AND NOT EXISTS (SELECT 1 FROM order_deletes d JOIN table_snapshots s ON s.snapshot_id = d.snapshot_id
                    WHERE d.row_id = r.row_id AND s.table_name = 'bronze.orders' AND s.operation = 'delete')),
tagged AS (
  SELECT order_id, customer_name, customer_email, category, amount, payment_method, status,
         order_timestamp, ingested_at, 1 AS del, 0 AS cur
  FROM raw_orders WHERE row_id IN (SELECT row_id FROM order_deletes)
  UNION ALL
  SELECT order_id, customer_name, customer_email, category, amount, payment_method, status,
         order_timestamp, ingested_at, 0, 1 FROM cur)
SELECT order_id, customer_name, customer_email, category, amount, payment_method, status,
       order_timestamp, ingested_at, CAST(sum(del) - sum(cur) AS BIGINT) AS missing_copies
FROM tagged
GROUP BY ALL HAVING sum(del) > sum(cur)
"""

_PER_SNAPSHOT_KEPT_SQL = f"""
WITH c AS ({_ORDER_COMMITS_SQL}),
life AS (
  SELECT r.*, b.sequence_number AS born,
         (SELECT min(s.sequence_number) FROM order_deletes d JOIN c s ON s.snapshot_id = d.snapshot_id
          WHERE d.row_id = r.row_id) AS died
  FROM raw_orders r JOIN c b ON b.snapshot_id = r.snapshot_id),
alive AS (
  SELECT c.snapshot_id, c.sequence_number, life.* EXCLUDE (snapshot_id)
  FROM c JOIN life ON life.born <= c.sequence_number AND (life.died IS NULL OR life.died > c.sequence_number)),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, order_id ORDER BY ingested_at DESC, row_id DESC) AS rn
    FROM alive) WHERE rn = 1)
"""

SALES_KPIS_BY_SNAPSHOT_SQL = f"""
{_PER_SNAPSHOT_KEPT_SQL}
SELECT snapshot_id, sequence_number, upper({STRIP_SQL.format('category')}) AS category,
       count(*) AS total_orders,
       count(*) FILTER (WHERE status IN ('COMPLETED', 'SHIPPED')) AS successful_orders,
       round(sum(CASE WHEN status IN ('COMPLETED', 'SHIPPED') THEN amount ELSE 0.0 END), 2) AS total_revenue,
       round(avg(CASE WHEN status IN ('COMPLETED', 'SHIPPED') THEN amount END), 2) AS avg_order_value
FROM kept GROUP BY ALL
"""

ORDERS_GATE_BY_SNAPSHOT_SQL = f"""
{_PER_SNAPSHOT_KEPT_SQL},
per_id AS (SELECT snapshot_id, order_id, count(*) AS n FROM kept GROUP BY ALL),
rules AS (
  SELECT c.snapshot_id, c.sequence_number,
         (SELECT count(*) FROM kept k WHERE k.snapshot_id = c.snapshot_id AND k.amount <= 0) AS bad,
         (SELECT count(*) FROM per_id p WHERE p.snapshot_id = c.snapshot_id AND p.n > 1) AS dups
  FROM c)
SELECT snapshot_id, sequence_number, 'positive_amount' AS rule, bad AS failures, bad = 0 AS passed FROM rules
UNION ALL
SELECT snapshot_id, sequence_number, 'unique_order_id', dups, dups = 0 FROM rules
"""

SALES_KPIS_AS_OF_SQL = f"""
SELECT upper_full({STRIP_SQL.format('category')}) AS category, count(*) AS total_orders,
       count(*) FILTER (WHERE status IN ('COMPLETED', 'SHIPPED')) AS successful_orders,
       round(sum(CASE WHEN status IN ('COMPLETED', 'SHIPPED') THEN amount ELSE 0.0 END), 2) AS total_revenue,
       round(avg(CASE WHEN status IN ('COMPLETED', 'SHIPPED') THEN amount END), 2) AS avg_order_value
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, row_id DESC) AS rn
  FROM ({READ_ORDERS_AS_OF_SQL})) WHERE rn = 1)
GROUP BY ALL
"""

_EXCEL_COMMITS_SQL = "SELECT * FROM table_snapshots WHERE table_name = 'bronze.excel_orders'"

EXCEL_ORDERS_AS_OF_SQL = f"""
WITH c AS ({_EXCEL_COMMITS_SQL}),
asked AS (SELECT max(sequence_number) AS seq FROM c
          WHERE sequence_number < (SELECT max(sequence_number) FROM c WHERE operation = 'delete')),
emptied AS (SELECT coalesce(max(sequence_number), 0) AS seq FROM c
            WHERE operation = 'delete' AND sequence_number <= (SELECT seq FROM asked))
SELECT l.* FROM excel_order_log l JOIN c USING (snapshot_id)
WHERE sequence_number <= (SELECT seq FROM asked) AND sequence_number > (SELECT seq FROM emptied)
"""

SHEET_LOAD_SUMMARIES_SQL = f"""
WITH c AS (SELECT snapshot_id, sequence_number, committed_at FROM ({_EXCEL_COMMITS_SQL}) WHERE operation = 'append'),
l AS (SELECT snapshot_id, file_name, (amount IS NULL OR amount <= 0)::INT AS bad FROM excel_order_log)
SELECT c.*, NULL AS file_name, count(l.snapshot_id) AS loaded_rows, coalesce(sum(bad), 0)::BIGINT AS bad_amounts
FROM c LEFT JOIN l USING (snapshot_id) GROUP BY ALL
UNION ALL
SELECT c.*, file_name, count(*), sum(bad)::BIGINT FROM c JOIN l USING (snapshot_id) GROUP BY ALL
"""
