"""Silver and gold order state as of every bronze commit.

``sales_kpis_by_snapshot`` and ``orders_gate_by_snapshot`` answer "what would the
daily job have published / gated at each commit".  Replaying the job once per
commit would cost ``rows x commits``; instead the kept row of every order id is
tracked along the commit sequence (:func:`strata.operators.sweep.kept_changes`),
each change becomes a signed contribution to its category, and running sums over
the commit sequence give every snapshot's totals.  Money is summed as exact
decimals so removals cancel additions exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import runtime
from strata.functions import round_money, upper_stripped
from strata.operators.sizing import broadcast_if_small
from strata.operators.sweep import OrderingKey, add_ordering_key, kept_changes
from strata.plans import history
from strata.plans.orders import DELIVERED_STATUSES

_DEC = "decimal(38,6)"


def _lifetimes(rows: DataFrame, deletes: DataFrame, snapshots: DataFrame, table: str) -> DataFrame:
    """Committed rows with ``_born`` and ``_died`` commit sequence numbers."""
    born = history.committed_rows(rows, snapshots, table).withColumnRenamed(history.SEQ, "_born")
    died = history.deleted_row_ids(deletes, snapshots, table).groupBy("row_id").agg(
        F.min(history.SEQ).alias("_died")
    )
    return born.join(broadcast_if_small(died), "row_id", "left")


def _max_seq(snapshots: DataFrame, table: str) -> int:
    got = history.table_commits(snapshots, table).agg(F.max("sequence_number")).collect()[0][0]
    return 0 if got is None else int(got)


def _contributions(changes: DataFrame, rows: DataFrame, measures: dict[str, Column], key: OrderingKey) -> DataFrame:
    """Signed per-change contributions: +measures of the new kept row, - of the old one."""
    projected = rows.select("row_id", *[m.alias(name) for name, m in measures.items()])
    sides = F.array(
        F.struct(F.col("_new").alias("_k"), F.lit(1).alias("_sign")),
        F.struct(F.col("_old").alias("_k"), F.lit(-1).alias("_sign")),
    )
    signed = (
        changes.select("_at", F.explode(sides).alias("_s"))
        .filter(F.col("_s._k").isNotNull())
        .select("_at", F.col("_s._k").alias("_k"), F.col("_s._sign").alias("_sign"))
        .select("_at", key.row_id("_k").alias("row_id"), "_sign")
    )
    return signed.join(projected, "row_id", "inner")


def _per_snapshot(deltas: DataFrame, group: str | None, sums: list[str], snapshots: DataFrame,
                  table: str, max_seq: int) -> DataFrame:
    """Running sums of signed deltas, expanded to every commit of ``table``.

    Deltas are first aggregated per (group, change point); each group then has
    at most one row per commit, so the running window per group is bounded by
    the commit log.  Each running total holds until the group's next change
    point and is joined to the commits in that range.
    """
    keys = [group] if group else []
    per_point = deltas.groupBy(*keys, "_at").agg(*[F.sum(F.col(c) * F.col("_sign")).alias(c) for c in sums])
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    running = part.orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_point.select(
        *keys,
        "_at",
        F.coalesce(F.lead("_at").over(part.orderBy("_at")), F.lit(max_seq + 1)).alias("_until"),
        *[F.sum(c).over(running).alias(c) for c in sums],
    )
    commits = broadcast_if_small(
        history.table_commits(snapshots, table).select("snapshot_id", "sequence_number")
    )
    spread = totals.withColumn("sequence_number", F.explode(F.sequence(F.col("_at"), F.col("_until") - 1)))
    return spread.join(commits, "sequence_number", "inner").drop("_at", "_until")


def _kept_state(rows: DataFrame, deletes: DataFrame, snapshots: DataFrame, table: str):
    """Narrow lifetimes of the committed rows, checkpointed once, and the kept-row changes.

    The lifetimes feed four passes (node maxima, change points, and both sides
    of the contributions); a reliable checkpoint in the shared folder computes
    the delete join once and cuts the lineage the passes would otherwise repeat.
    """
    runtime.shared_dir(rows.sparkSession)
    max_seq = _max_seq(snapshots, table)
    narrow = rows.select("row_id", "snapshot_id", "order_id", "category", "amount", "status", "ingested_at")
    life, key = add_ordering_key(_lifetimes(narrow, deletes, snapshots, table))
    life = life.drop("snapshot_id", "ingested_at").checkpoint(eager=True)
    changes = kept_changes(life, "order_id", "_born", "_died", "_key", max_seq)
    return life, changes, max_seq, key


def sales_kpis_by_snapshot(rows: DataFrame, deletes: DataFrame, snapshots: DataFrame,
                           table: str = history.ORDERS_TABLE) -> DataFrame:
    """Per commit and category: the KPIs the gold model gives over the rows as of that commit."""
    life, changes, max_seq, key = _kept_state(rows, deletes, snapshots, table)
    delivered = F.col("status").isin(*DELIVERED_STATUSES)
    amount = F.col("amount").cast(_DEC)
    zero = F.lit(0).cast(_DEC)
    measures = {
        "category": upper_stripped("category"),
        "n_orders": F.lit(1).cast("bigint"),
        "n_delivered": F.when(delivered, 1).otherwise(0).cast("bigint"),
        "n_revenue_terms": F.when(delivered & amount.isNull(), 0).otherwise(1).cast("bigint"),
        "revenue": F.when(delivered, F.coalesce(amount, zero)).otherwise(zero),
        "n_delivered_amounts": F.when(delivered & amount.isNotNull(), 1).otherwise(0).cast("bigint"),
    }
    deltas = _contributions(changes, life, measures, key)
    sums = ["n_orders", "n_delivered", "n_revenue_terms", "revenue", "n_delivered_amounts"]
    state = _per_snapshot(deltas, "category", sums, snapshots, table, max_seq)
    return state.filter(F.col("n_orders") > 0).select(
        "snapshot_id",
        "sequence_number",
        "category",
        F.col("n_orders").cast("bigint").alias("total_orders"),
        F.col("n_delivered").cast("bigint").alias("successful_orders"),
        F.when(F.col("n_revenue_terms") > 0, round_money(F.col("revenue")).cast("double")).alias("total_revenue"),
        F.when(
            F.col("n_delivered_amounts") > 0,
            round_money(F.col("revenue") / F.col("n_delivered_amounts")).cast("double"),
        ).alias("avg_order_value"),
    )


def orders_gate_by_snapshot(rows: DataFrame, deletes: DataFrame, snapshots: DataFrame,
                            table: str = history.ORDERS_TABLE) -> DataFrame:
    """Per commit: the two silver orders rules over the silver state as of that commit.

    The silver state holds at most one kept row per order id at every commit,
    so ``unique_order_id`` is evaluated by counting ids whose kept-row count at a
    commit exceeds one.
    """
    life, changes, max_seq, key = _kept_state(rows, deletes, snapshots, table)
    measures = {
        "bad_amounts": F.when(F.col("amount") <= 0, 1).otherwise(0).cast("bigint"),
        "silver_rows": F.lit(1).cast("bigint"),
    }
    deltas = _contributions(changes, life, measures, key)
    state = _per_snapshot(deltas, None, ["bad_amounts", "silver_rows"], snapshots, table, max_seq)
    # Ids holding more than one silver row at a commit: per id and change point
    # the kept-row count is 1 (a kept row) or 0, as the change points show.
    per_id = changes.select(
        "order_id", "_at", F.when(F.col("_new").isNotNull(), 1).otherwise(0).alias("_rows")
    )
    dup_points = per_id.filter(F.col("_rows") > 1).groupBy("_at").agg(F.count(F.lit(1)).alias("dups"))
    commits = history.table_commits(snapshots, table).select("snapshot_id", "sequence_number")
    running = Window.orderBy("sequence_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dups = (
        commits.join(dup_points, commits["sequence_number"] == dup_points["_at"], "left")
        .select("snapshot_id", F.sum(F.coalesce("dups", F.lit(0))).over(running).alias("dup_ids"))
    )
    full = commits.join(state.drop("sequence_number"), "snapshot_id", "left").join(dups, "snapshot_id", "left")
    report = full.select(
        "snapshot_id",
        "sequence_number",
        F.explode(
            F.array(
                F.struct(F.lit("positive_amount").alias("rule"),
                         F.coalesce("bad_amounts", F.lit(0)).cast("bigint").alias("failures")),
                F.struct(F.lit("unique_order_id").alias("rule"),
                         F.coalesce("dup_ids", F.lit(0)).cast("bigint").alias("failures")),
            )
        ).alias("r"),
    )
    return report.select(
        "snapshot_id", "sequence_number", "r.rule", "r.failures", (F.col("r.failures") == 0).alias("passed")
    )
