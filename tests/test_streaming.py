"""Structured Streaming jobs: final results equal the batch queries, restarts resume,
and a replayed micro-batch is not applied twice.  Rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import runtime, schemas
from strata.plans import access, history, orders
from strata.sources import json_users, tables
from strata.streaming import access as access_stream
from strata.streaming import orders as orders_stream
from strata.streaming import users as users_stream
from tests.conftest import data_dir

NOW = dt.datetime(2026, 9, 10, 12, 0, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(df, folder, n):
    df.repartitionByRange(n, "row_id").write.mode("append").parquet(folder)


def order_rows(spark, rows):
    return spark.createDataFrame(
        [(rid, sid, oid, "n", "e", cat, amt, "Card", st, T0, T0 + dt.timedelta(days=day))
         for rid, sid, oid, cat, amt, st, day in rows],
        schemas.RAW_ORDERS,
    )


def test_orders_stream_resumes_and_matches_batch(spark, tmp_path):
    commits = spark.createDataFrame(
        [(11, "bronze.orders", None, 1, T0, "append"), (12, "bronze.orders", 11, 2, T0, "append")],
        schemas.TABLE_SNAPSHOTS,
    )
    first = order_rows(spark, [
        (1, 11, "A", "Toys", 5.0, "SHIPPED", 1), (2, 11, "B", "Pets", 3.0, "PLACED", 1),
        (3, 11, None, "Toys", 1.0, "COMPLETED", 1), (4, 99, "Z", "Toys", 9.0, "SHIPPED", 1),
    ])
    second = order_rows(spark, [
        (5, 12, "A", "Pets", 6.0, "COMPLETED", 2), (6, 12, "B", "Pets", 3.0, "PLACED", 0),
        (7, 12, None, "Toys", -1.0, "SHIPPED", 3),
    ])
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    land(first, landing, 2)
    orders_stream.run_orders_stream(spark, landing, commits, root)
    land(second, landing, 2)
    orders_stream.run_orders_stream(spark, landing, commits, root)
    orders_stream.run_orders_stream(spark, landing, commits, root)
    committed = history.committed_rows(first.unionByName(second), commits).drop("_seq")
    want = orders.clean_orders(committed, NOW)
    assert same(orders_stream.read_silver(spark, root).drop("transformed_at"), want.drop("transformed_at"))
    gold = orders_stream.read_gold(spark, root).drop("last_calculated_at")
    assert same(gold, orders.sales_financial_kpis(want, NOW).drop("last_calculated_at"))


def test_replayed_epoch_is_not_applied_twice(spark, tmp_path):
    paths = orders_stream.StreamPaths(str(tmp_path / "root"))
    rows = order_rows(spark, [(1, 11, "A", "Toys", 5.0, "SHIPPED", 1), (2, 11, "B", "Toys", 2.0, "SHIPPED", 1)])
    updates = orders_stream.kept_per_order(rows)
    apply = orders_stream.batch_writer(spark, paths, with_kpis=True)
    apply(updates, 0)
    gold = [tuple(r) for r in orders_stream.read_gold(spark, paths.root).collect()]
    apply(updates, 0)
    assert [tuple(r) for r in orders_stream.read_gold(spark, paths.root).collect()] == gold
    assert orders_stream.read_gold(spark, paths.root).collect()[0]["total_orders"] == 2


def test_gold_is_published_after_a_stop_behind_the_state(spark, tmp_path, monkeypatch):
    paths = orders_stream.StreamPaths(str(tmp_path / "root"))
    updates = orders_stream.kept_per_order(order_rows(spark, [(1, 11, "A", "Toys", 5.0, "SHIPPED", 1)]))
    apply = orders_stream.batch_writer(spark, paths, with_kpis=True)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(orders_stream, "_publish_gold", stop)
        with pytest.raises(InterruptedError):
            apply(updates, 0)
    apply(updates, 0)
    assert [r["total_orders"] for r in orders_stream.read_gold(spark, paths.root).collect()] == [1]


def test_payload_stream_loads_each_payload_once(spark, tmp_path):
    payloads = tables.user_payloads(spark, data_dir("sf0.001"))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    payloads.repartition(2).write.parquet(landing)
    users_stream.run_payload_ingest(spark, landing, root)
    users_stream.run_payload_ingest(spark, landing, root)
    got = users_stream.read_loaded(spark, root)
    want = json_users.ingest_json_users(payloads, NOW)
    assert same(got.drop("ingested_at"), want.drop("ingested_at"))
    per_payload = got.groupBy("payload_id").agg(F.countDistinct("ingested_at").alias("n"))
    assert per_payload.filter("n > 1").count() == 0


def test_access_stream_labels_every_request_once(spark, tmp_path):
    d = data_dir("sf0.001")
    requests, rules = tables.access_requests(spark, d), tables.access_rules(spark, d)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "root")
    requests.repartitionByRange(3, "request_id").write.parquet(landing)
    runtime.prepare(spark)
    access_stream.run_access_audit(spark, landing, rules, root)
    access_stream.run_access_audit(spark, landing, rules, root)
    assert same(access_stream.read_decisions(spark, root), access.audit_access(requests, rules))
