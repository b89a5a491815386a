"""Bronze history: time travel, per-snapshot sweeps against brute-force replay, and
commits written by the warehouse (append, delete, restore, uncommitted writes).

Order contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.jobs import bronze_orders
from strata.plans import history, orders, quality, snapshots
from strata.warehouse.store import Warehouse

NOW = dt.datetime(2026, 9, 10, 12, 0, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def random_history(spark, seed: int, commits: int = 14, rows_per_append: int = 12):
    """A random row log, delete log and commit log with NULL ids, repeats and odd amounts."""
    rnd = random.Random(seed)
    snaps, rows, deletes, alive = [], [], [], []
    parent, row_id = None, 0
    for seq in range(1, commits + 1):
        sid = rnd.getrandbits(62)
        op = "delete" if alive and rnd.random() < 0.25 else "append"
        snaps.append((sid, "bronze.orders", parent, seq, T0 + dt.timedelta(days=seq), op))
        if op == "append":
            ing = T0 + dt.timedelta(days=rnd.choice([seq, seq, seq - 3]))
            for _ in range(rows_per_append):
                oid = rnd.choice(["A", "B", "C", "D", None, "a", "A "])
                rows.append((row_id, sid, oid, "n", "e", rnd.choice(["Toys", " toys", "Pets", None]),
                             rnd.choice([10.0, 0.0, -2.5, None, 3.33]), "Card",
                             rnd.choice(["COMPLETED", "SHIPPED", "PLACED", None]), T0, ing))
                alive.append(row_id)
                row_id += 1
        else:
            for r in rnd.sample(alive, k=max(1, len(alive) // 4)):
                deletes.append((r, sid))
                alive.remove(r)
        parent = sid
    # A write that never committed.
    rows.append((row_id, 12345, "A", "n", "e", "Toys", 99.0, "Card", "SHIPPED", T0, T0 + dt.timedelta(days=99)))
    raw = spark.createDataFrame(rows, schemas.RAW_ORDERS)
    dels = spark.createDataFrame(deletes, schemas.ORDER_DELETES)
    commits = spark.createDataFrame(snaps, schemas.TABLE_SNAPSHOTS)
    return raw, dels, commits, snaps


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_sweeps_equal_replay_at_every_snapshot(spark, seed):
    raw, dels, commits, snaps = random_history(spark, seed, commits=9)
    by_snap = snapshots.sales_kpis_by_snapshot(raw, dels, commits).cache()
    gates = snapshots.orders_gate_by_snapshot(raw, dels, commits).cache()
    summaries = history.snapshot_summaries(raw, dels, commits).cache()
    for sid, *_ in snaps:
        past = history.rows_as_of(raw, dels, commits, sid)
        silver = orders.clean_orders(past, NOW)
        want = orders.sales_financial_kpis(silver, NOW).drop("last_calculated_at")
        got = by_snap.filter(F.col("snapshot_id") == sid).drop("snapshot_id", "sequence_number")
        assert same(got, want), sid
        want_gate = quality.orders_gate_report(silver)
        got_gate = gates.filter(F.col("snapshot_id") == sid).select("rule", "failures", "passed")
        assert same(got_gate, want_gate), sid
        m = history.measure(past).collect()[0]
        s = summaries.filter(F.col("snapshot_id") == sid).collect()[0]
        assert (s["total_rows"], s["total_amount"]) == (m["order_count"], m["total_amount"])


def test_as_of_excludes_uncommitted_and_later_commits(spark):
    raw, dels, commits, snaps = random_history(spark, 7)
    first = snaps[0][0]
    got = history.rows_as_of(raw, dels, commits, first)
    assert got.filter(F.col("snapshot_id") != first).count() == 0
    assert history.uncommitted_rows(raw, commits).select("snapshot_id").distinct().collect()[0][0] == 12345
    assert history.current_rows(raw, dels, commits).filter(F.col("snapshot_id") == 12345).count() == 0
    with pytest.raises(history.UnknownSnapshotError):
        history.rows_as_of(raw, dels, commits, 424242)


def test_changes_between_equal_set_difference(spark):
    raw, dels, commits, snaps = random_history(spark, 11)
    a, b = snaps[3][0], snaps[-1][0]
    got = history.changes_between(raw, dels, commits, a, b)
    ra, rb = history.rows_as_of(raw, dels, commits, a), history.rows_as_of(raw, dels, commits, b)
    added = rb.join(ra.select("row_id"), "row_id", "left_anti")
    removed = ra.join(rb.select("row_id"), "row_id", "left_anti")
    assert same(got.filter("change = 'added'").drop("change"), added)
    assert same(got.filter("change = 'removed'").drop("change"), removed)


def test_as_of_plan_prunes_later_commits(spark):
    raw, dels, commits, snaps = random_history(spark, 5)
    plan = history.rows_as_of(raw, dels, commits, snaps[2][0])._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence_number" in plan and "<= 3" in plan


# ------------------------------------------------------------ warehouse commits
SAMPLE = [
    ("Electronics", 1250.0, "COMPLETED"), ("Apparel", 85.5, "COMPLETED"), ("Electronics", 450.0, "SHIPPED"),
    ("Home & Kitchen", 320.0, "COMPLETED"), ("Books", 42.0, "COMPLETED"), ("Apparel", 195.0, "CANCELLED"),
    ("Electronics", 2100.0, "SHIPPED"), ("Home & Kitchen", 115.0, "RETURNED"), ("Books", 68.0, "COMPLETED"),
    ("Electronics", 780.0, "COMPLETED"),
]


def sample_batch(spark):
    rows = [(f"ORD-{1001 + i}", f"Person {i}", f"p{i}@example.invalid", c, a, "Card", s, T0, T0)
            for i, (c, a, s) in enumerate(SAMPLE)]
    return spark.createDataFrame(rows, schemas.BRONZE_ORDERS)


def measure(df):
    m = history.measure(df).collect()[0]
    return m["order_count"], m["total_amount"]


def test_recovery_golden_on_warehouse(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = wh.history(history.ORDERS_TABLE)
    v1 = table.append(sample_batch(spark), NOW)
    assert measure(table.current()) == (10, 5405.5)
    gone = bronze_orders.delete_category(wh, "Electronics", NOW)
    assert gone["deleted_rows"] == 4
    assert measure(table.current()) == (6, 825.5)
    assert measure(table.as_of(v1["snapshot_id"])) == (10, 5405.5)
    bronze_orders.restore_where(wh, v1["snapshot_id"], F.col("category") == "Electronics", NOW)
    assert measure(table.current()) == (10, 5405.5)
    # Restoring again is a plain append: rows are duplicated.
    bronze_orders.restore_where(wh, v1["snapshot_id"], F.col("category") == "Electronics", NOW)
    assert measure(table.current()) == (14, 9985.5)
    # Earlier versions never change.
    assert measure(table.as_of(v1["snapshot_id"])) == (10, 5405.5)
    ops = [r["operation"] for r in table.commits().orderBy("sequence_number").collect()]
    assert ops == ["append", "delete", "append", "append"]


def test_null_predicate_keeps_row_and_uncommitted_write_is_invisible(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = wh.history(history.ORDERS_TABLE)
    batch = sample_batch(spark).withColumn("category", F.when(F.col("order_id") == "ORD-1001", None)
                                           .otherwise(F.col("category")))
    table.append(batch, NOW)
    table.delete_where(F.col("category") == "Electronics", NOW)
    assert table.current().filter(F.col("category").isNull()).count() == 1
    # Files written for a snapshot without its commit row are never read.
    batch.select(F.lit(999).cast("bigint").alias("row_id"), F.lit(7).cast("bigint").alias("snapshot_id"),
                 *batch.columns).write.parquet(f"{table.own}/rows/commit-7")
    assert table.current().count() == 7
