"""Bronze history: commit log, current rows and time travel.

A bronze table with history is three ordinary tables:

* a row log: every row ever appended, with a unique ``row_id`` and the
  ``snapshot_id`` of the commit that wrote it;
* a delete log: ``(row_id, snapshot_id)`` of every row removed by a delete commit;
* a commit log: ``snapshot_id, table_name, parent_id, sequence_number,
  committed_at, operation``.

A row belongs to the table as of snapshot S when its commit is in the log with a
sequence number at most that of S and no delete at or before S names it.  Rows
whose ``snapshot_id`` is absent from the commit log come from writes that never
committed and are never visible.  Later commits never change what S returns.

The commit log is small and bounded (one row per commit), so it is broadcast
behind a size check.  The delete log grows with the data but is usually far
smaller than the row log: its row ids are broadcast when a size check allows,
so the anti-join does not shuffle the row log; past the bound both logs are
shuffled by ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import round_money
from strata.operators.sizing import broadcast_if_small

ORDERS_TABLE = "bronze.orders"
EXCEL_TABLE = "bronze.excel_orders"
BRONZE_HISTORY_TABLES = (ORDERS_TABLE, EXCEL_TABLE)
# Tables that are only ever reloaded as a whole: a delete commit removes every row they hold.
RELOADED_TABLES = (EXCEL_TABLE,)

SEQ = "_seq"


class UnknownSnapshotError(ValueError):
    """Raised when a snapshot id is not a commit of the table."""


def table_commits(snapshots: DataFrame, table: str = ORDERS_TABLE) -> DataFrame:
    """The commits of one table."""
    return snapshots.filter(F.col("table_name") == F.lit(table))


def _commit_seq(snapshots: DataFrame, table: str, operation: str | None = None) -> DataFrame:
    commits = table_commits(snapshots, table)
    if operation is not None:
        commits = commits.filter(F.col("operation") == F.lit(operation))
    return broadcast_if_small(commits.select("snapshot_id", F.col("sequence_number").alias(SEQ)))


def committed_rows(rows: DataFrame, snapshots: DataFrame, table: str = ORDERS_TABLE) -> DataFrame:
    """Rows written by a committed snapshot of ``table``, with its sequence number as ``_seq``."""
    return rows.join(_commit_seq(snapshots, table), "snapshot_id", "inner")


def deleted_row_ids(deletes: DataFrame, snapshots: DataFrame, table: str = ORDERS_TABLE,
                    operation: str | None = None) -> DataFrame:
    """``row_id`` and ``_seq`` of every committed delete of ``table``."""
    return deletes.join(_commit_seq(snapshots, table, operation), "snapshot_id", "inner").select(
        "row_id", SEQ
    )


def current_rows(rows: DataFrame, deletes: DataFrame, snapshots: DataFrame,
                 table: str = ORDERS_TABLE) -> DataFrame:
    """Current rows: committed appends minus committed deletes, all columns as stored."""
    live = committed_rows(rows, snapshots, table)
    gone = deleted_row_ids(deletes, snapshots, table, operation="delete").select("row_id")
    return live.join(broadcast_if_small(gone), "row_id", "left_anti").select(*rows.columns)


def uncommitted_rows(rows: DataFrame, snapshots: DataFrame, table: str = ORDERS_TABLE) -> DataFrame:
    """Rows whose snapshot is not a commit of ``table``: writes that never committed."""
    commits = broadcast_if_small(table_commits(snapshots, table).select("snapshot_id"))
    return rows.join(commits, "snapshot_id", "left_anti").select(*rows.columns)


# ------------------------------------------------------------ snapshot lookup
def snapshot_sequence(snapshots: DataFrame, snapshot_id: int, table: str = ORDERS_TABLE) -> int:
    """Sequence number of a snapshot of ``table``; unknown ids raise."""
    found = (
        table_commits(snapshots, table)
        .filter(F.col("snapshot_id") == F.lit(snapshot_id))
        .select("sequence_number")
        .limit(2)
        .collect()
    )
    if not found:
        raise UnknownSnapshotError(f"{snapshot_id} is not a snapshot of {table}")
    return int(found[0][0])


def _first(df: DataFrame, col: str):
    got = df.select(col).limit(1).collect()
    return None if not got else got[0][0]


def earliest_delete_parent(snapshots: DataFrame, table: str = ORDERS_TABLE) -> int:
    """Parent of the earliest delete commit of ``table``: the state before data was first removed."""
    deletes = table_commits(snapshots, table).filter(F.col("operation") == "delete")
    parent = _first(deletes.orderBy("sequence_number"), "parent_id")
    if parent is None:
        raise UnknownSnapshotError(f"{table} has no delete commit with a parent")
    return int(parent)


def latest_delete(snapshots: DataFrame, table: str = ORDERS_TABLE) -> tuple[int, int]:
    """``(snapshot_id, parent_id)`` of the latest delete commit of ``table``."""
    got = (
        table_commits(snapshots, table)
        .filter(F.col("operation") == "delete")
        .orderBy(F.col("sequence_number").desc())
        .select("snapshot_id", "parent_id")
        .limit(1)
        .collect()
    )
    if not got:
        raise UnknownSnapshotError(f"{table} has no delete commit")
    return int(got[0][0]), int(got[0][1])


def latest_snapshot(snapshots: DataFrame, table: str = ORDERS_TABLE) -> tuple[int, int | None]:
    """``(snapshot_id, parent_id)`` of the commit of ``table`` with the greatest sequence number."""
    got = (
        table_commits(snapshots, table)
        .orderBy(F.col("sequence_number").desc())
        .select("snapshot_id", "parent_id")
        .limit(1)
        .collect()
    )
    if not got:
        raise UnknownSnapshotError(f"{table} has no commit")
    parent = got[0][1]
    return int(got[0][0]), (None if parent is None else int(parent))


# --------------------------------------------------------------- time travel
def rows_as_of(rows: DataFrame, deletes: DataFrame, snapshots: DataFrame, snapshot_id: int,
               table: str = ORDERS_TABLE) -> DataFrame:
    """The rows of ``table`` as of ``snapshot_id``, all columns as stored.

    The sequence number is looked up once, so the plan is pinned to that
    snapshot: rows and deletes of later commits are dropped by the join with the
    commit log, before anything is shuffled.
    """
    seq = snapshot_sequence(snapshots, snapshot_id, table)
    live = committed_rows(rows, snapshots, table).filter(F.col(SEQ) <= seq)
    gone = deleted_row_ids(deletes, snapshots, table).filter(F.col(SEQ) <= seq).select("row_id")
    return live.join(broadcast_if_small(gone), "row_id", "left_anti").select(*rows.columns)


def reload_snapshots(snapshots: DataFrame, snapshot_id: int, table: str = EXCEL_TABLE) -> list[int]:
    """The commits whose rows a reloaded table holds as of ``snapshot_id``: those since it was last emptied.

    Only the commit log is read, which has one row per commit.
    """
    seq = snapshot_sequence(snapshots, snapshot_id, table)
    until = table_commits(snapshots, table).where(F.col("sequence_number") <= seq)
    emptied = until.where("operation = 'delete'").agg(F.max("sequence_number")).first()[0]
    since = until if emptied is None else until.where(F.col("sequence_number") > emptied)
    return [r[0] for r in since.select("snapshot_id").collect()]


def rows_of(rows: DataFrame, snapshots: list[int]) -> DataFrame:
    """The rows that these commits wrote, filtered at the scan."""
    return rows.where(F.col("snapshot_id").isin(snapshots))


def before_latest_delete(snapshots: DataFrame, table: str = EXCEL_TABLE) -> int:
    """The last commit before the latest delete commit of ``table``."""
    commits = table_commits(snapshots, table)
    deleted = commits.where("operation = 'delete'").agg(F.max("sequence_number")).first()[0]
    earlier = commits.where(F.col("sequence_number") < F.lit(deleted)).orderBy(F.desc("sequence_number")).first()
    if earlier is None:
        raise UnknownSnapshotError(f"{table} has no commit before a delete commit")
    return earlier["snapshot_id"]


def reload_summaries(rows: DataFrame, snapshots: DataFrame, table: str = EXCEL_TABLE) -> DataFrame:
    """Rows and bad amounts (missing, 0 or less) of every reload, in total and per file.

    Both levels come from one pass over the log.  The total has no ``file_name``,
    and is there for a reload that loaded nothing, too.
    """
    loads = table_commits(snapshots, table).where("operation = 'append'").select(
        "snapshot_id", "sequence_number", "committed_at")
    loaded = rows.join(broadcast_if_small(loads.select("snapshot_id")), "snapshot_id", "left_semi")
    counts = loaded.groupingSets([["snapshot_id", "file_name"], ["snapshot_id"]], "snapshot_id", "file_name").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_if(F.col("amount").isNull() | (F.col("amount") <= 0)).alias("bad_amounts"))
    return loads.join(counts, "snapshot_id", "left").select(
        *loads.columns, "file_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loaded_rows", "bad_amounts")))


def changes_between(rows: DataFrame, deletes: DataFrame, snapshots: DataFrame,
                    from_snapshot: int, to_snapshot: int, table: str = ORDERS_TABLE) -> DataFrame:
    """Rows present as of exactly one of two snapshots, labelled ``added`` or ``removed``.

    A row is present as of S when it was born at or before S and not deleted at
    or before S, so the comparison needs one pass over the row log and one
    left join of the delete log, not two full as-of reads.
    """
    a = snapshot_sequence(snapshots, from_snapshot, table)
    b = snapshot_sequence(snapshots, to_snapshot, table)
    hi = max(a, b)
    born = committed_rows(rows, snapshots, table).filter(F.col(SEQ) <= hi)
    died = deleted_row_ids(deletes, snapshots, table).filter(F.col(SEQ) <= hi)
    died = died.select("row_id", F.col(SEQ).alias("_died"))
    life = born.join(broadcast_if_small(died), "row_id", "left")
    in_a = (F.col(SEQ) <= a) & (F.col("_died").isNull() | (F.col("_died") > a))
    in_b = (F.col(SEQ) <= b) & (F.col("_died").isNull() | (F.col("_died") > b))
    change = F.when(in_b & ~in_a, F.lit("added")).when(in_a & ~in_b, F.lit("removed"))
    out = life.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select("change", *rows.columns)


# ------------------------------------------------------------ commit listing
def list_snapshots(snapshots: DataFrame, tables=BRONZE_HISTORY_TABLES) -> DataFrame:
    """Commits of the bronze tables, per table newest first (time, then sequence)."""
    return (
        snapshots.filter(F.col("table_name").isin(*tables))
        .orderBy(
            F.col("table_name").asc(),
            F.col("committed_at").desc(),
            F.col("sequence_number").desc(),
        )
        .select("table_name", "snapshot_id", "committed_at", "operation")
    )


def latest_snapshots(snapshots: DataFrame, k: int = 5, tables=BRONZE_HISTORY_TABLES) -> DataFrame:
    """The ``k`` most recent commits of each table, ranked 1 (newest) to ``k``."""
    w = Window.partitionBy("table_name").orderBy(
        F.col("committed_at").desc(), F.col("sequence_number").desc()
    )
    return (
        snapshots.filter(F.col("table_name").isin(*tables))
        .withColumn("recency_rank", F.row_number().over(w))
        .filter(F.col("recency_rank") <= k)
        .select("table_name", "recency_rank", "snapshot_id", "committed_at", "operation")
        .orderBy("table_name", "recency_rank")
    )


# ----------------------------------------------------------- table measures
def measure(rows: DataFrame) -> DataFrame:
    """Row count and rounded total amount of a set of order rows."""
    return rows.agg(
        F.count(F.lit(1)).alias("order_count"),
        round_money(F.sum("amount")).alias("total_amount"),
    )


def snapshot_summaries(rows: DataFrame, deletes: DataFrame, snapshots: DataFrame,
                       table: str = ORDERS_TABLE) -> DataFrame:
    """Per commit: rows added and deleted, and the table's row count and amount as of it.

    Each row contributes +1 and +amount at the commit that wrote it and the
    reverse at the delete that removed it; a running sum over the commit
    sequence yields the totals as of every commit.  Amounts are summed as
    decimals so the subtraction of deleted rows is exact.
    """
    commits = table_commits(snapshots, table).select(
        "snapshot_id", "sequence_number", "committed_at", "operation"
    )
    seqs = _commit_seq(snapshots, table)
    dec = "decimal(38,6)"
    born = committed_rows(rows.select("row_id", "snapshot_id", "amount"), snapshots, table)
    added = born.groupBy(SEQ).agg(
        F.count(F.lit(1)).alias("added_rows"),
        F.count("amount").alias("d_amounts"),
        F.sum(F.col("amount").cast(dec)).alias("d_amount"),
    )
    died = deleted_row_ids(deletes, snapshots, table).join(
        born.select("row_id", "amount", F.col(SEQ).alias("_born")), "row_id", "inner"
    )
    # A row deleted at or before its own commit is never visible: it leaves when it comes.
    died = died.withColumn(SEQ, F.greatest(F.col(SEQ), F.col("_born")))
    removed = died.groupBy(SEQ).agg(
        F.count(F.lit(1)).alias("removed_rows"),
        F.count("amount").alias("r_amounts"),
        F.sum(F.col("amount").cast(dec)).alias("r_amount"),
    )
    delete_log = deletes.join(seqs, "snapshot_id", "inner").groupBy(SEQ).agg(
        F.count(F.lit(1)).alias("deleted_rows")
    )
    per_seq = (
        seqs.join(added, SEQ, "left").join(removed, SEQ, "left").join(delete_log, SEQ, "left")
        .na.fill(0, ["added_rows", "removed_rows", "deleted_rows", "d_amounts", "r_amounts"])
    )
    running = Window.orderBy(SEQ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast(dec)
    totals = per_seq.select(
        "snapshot_id",
        "added_rows",
        "deleted_rows",
        F.sum(F.col("added_rows") - F.col("removed_rows")).over(running).alias("total_rows"),
        F.sum(F.col("d_amounts") - F.col("r_amounts")).over(running).alias("_n_amounts"),
        F.sum(F.coalesce("d_amount", zero) - F.coalesce("r_amount", zero)).over(running).alias("_amt"),
    )
    return commits.join(totals, "snapshot_id", "inner").select(
        "snapshot_id",
        "sequence_number",
        "committed_at",
        "operation",
        F.col("added_rows").cast("bigint"),
        F.col("deleted_rows").cast("bigint"),
        F.col("total_rows").cast("bigint"),
        F.when(F.col("_n_amounts") > 0, round_money(F.col("_amt")).cast("double")).alias("total_amount"),
    ).orderBy("sequence_number")
