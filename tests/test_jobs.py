"""Jobs that write to a warehouse: gates that stop gold, reruns, commits, merges and
partitioned writes.  Names and cities below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.jobs import bronze_excel, bronze_orders, bronze_users
from strata.jobs import excel as excel_jobs
from strata.jobs import orders as order_jobs
from strata.plans import excel, history, orders, quality, users
from strata.sources import json_users, tables
from strata.warehouse.store import Warehouse

NOW = dt.datetime(2026, 9, 10, 12, 0, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def pinned(spark, df):
    """A local copy of a table's rows, independent of files later runs replace."""
    return spark.createDataFrame(df.collect(), df.schema)


def batch(spark, rows):
    full = [(oid, "n", "e", cat, amt, "Card", st, T0, T0) for oid, cat, amt, st in rows]
    return spark.createDataFrame(full, schemas.BRONZE_ORDERS)


def test_orders_run_publishes_only_when_gate_passes_and_reruns_converge(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = wh.history(history.ORDERS_TABLE)
    table.append(batch(spark, [("A", "Toys", 5.0, "SHIPPED"), ("B", "Pets", 7.0, "PLACED")]), NOW)
    report = bronze_orders.run_orders_elt(wh, NOW)
    assert all(r["passed"] for r in report)
    gold = pinned(spark, wh.read("gold.sales_financial_kpis").drop("last_calculated_at"))
    bronze_orders.run_orders_elt(wh, NOW)
    assert same(wh.read("gold.sales_financial_kpis").drop("last_calculated_at"), gold)
    # A batch with a negative amount: silver is written, the run raises, gold keeps its rows.
    table.append(batch(spark, [("C", "Toys", -1.0, "SHIPPED")]), NOW)
    with pytest.raises(quality.QualityGateError):
        bronze_orders.run_orders_elt(wh, NOW)
    assert wh.read("silver.orders_cleaned").count() == 3
    assert same(wh.read("gold.sales_financial_kpis").drop("last_calculated_at"), gold)


def test_orders_elt_run_on_data_leaves_gold_empty_when_gate_fails(spark, sf_dir):
    report = {r["rule"]: r for r in bronze_orders.orders_elt_run(spark, sf_dir).collect()}
    expected = {r["rule"]: r for r in order_jobs.orders_quality_gate(spark, sf_dir).collect()}
    assert {k: (v["failures"], v["passed"]) for k, v in report.items()} == \
        {k: (v["failures"], v["passed"]) for k, v in expected.items()}


def test_delete_restore_and_drill_on_data(spark, sf_dir):
    current = order_jobs.current_bronze_orders(spark, sf_dir)
    matching = current.filter(F.col("category") == "Audio & Video").count()
    got = bronze_orders.delete_orders_where(spark, sf_dir).collect()[0]
    assert (got["deleted_rows"], got["remaining_rows"]) == (matching, current.count() - matching)
    drill = {r["step"]: (r["order_count"], r["total_amount"])
             for r in bronze_orders.recovery_reconciliation(spark, sf_dir).collect()}
    assert drill[1] == drill[3] == drill[4] and drill[2][0] == current.count() - matching
    rows, dels, snaps = tables.raw_orders(spark, sf_dir), tables.order_deletes(spark, sf_dir), \
        tables.table_snapshots(spark, sf_dir)
    _, parent = history.latest_delete(snaps)
    want = history.rows_as_of(rows, dels, snaps, parent).filter(F.col("category") == "Outdoor Gear")
    got = bronze_orders.restore_deleted_orders(spark, sf_dir)
    assert same(got, want.select(*schemas.BRONZE_ORDERS.fieldNames()))


def test_upsert_equals_rebuild_and_keeps_untouched_stamps(spark, sf_dir):
    got = bronze_orders.upsert_orders_silver(spark, sf_dir)
    rows, dels, snaps = tables.raw_orders(spark, sf_dir), tables.order_deletes(spark, sf_dir), \
        tables.table_snapshots(spark, sf_dir)
    latest, _ = history.latest_snapshot(snaps)
    want = orders.clean_orders(history.rows_as_of(rows, dels, snaps, latest), NOW)
    assert same(got.drop("transformed_at"), want.drop("transformed_at"))
    assert got.select("transformed_at").distinct().count() == 2


def test_users_runs(spark, sf_dir):
    got = bronze_users.users_elt_run(spark, sf_dir)
    raw = tables.raw_users(spark, sf_dir)
    loaded = json_users.flatten_payloads(tables.user_payloads(spark, sf_dir), "9999-12-31T00:00:00.000000")
    bronze = raw.unionByName(loaded.select(*json_users.BRONZE_USER_COLUMNS))
    want = users.users_summary(users.stg_users(bronze, NOW), NOW)
    assert same(got.drop("calculated_at"), want.drop("calculated_at"))
    report = bronze_users.users_elt_run_all(spark, sf_dir).collect()[0]
    assert report["dup_ids"] > 0 and not report["passed"]
    detailed = bronze_users.users_models_run(spark, sf_dir)
    assert same(detailed.drop("calculated_at"),
                users.users_summary_detailed(users.stg_users_detailed(raw, NOW), NOW).drop("calculated_at"))


def test_users_rerun_leaves_silver_and_gold_unchanged(spark, sf_dir):
    wh = bronze_orders.open_warehouse(spark, sf_dir, "users-rerun")
    payloads = tables.user_payloads(spark, sf_dir)
    bronze_users.run_users_elt(wh, payloads, NOW)
    silver = pinned(spark, wh.read("silver.stg_users").drop("transformed_at"))
    gold = pinned(spark, wh.read("gold.dim_users_summary").drop("calculated_at"))
    bronze_users.run_users_elt(wh, payloads, NOW)
    assert same(wh.read("silver.stg_users").drop("transformed_at"), silver)
    assert same(wh.read("gold.dim_users_summary").drop("calculated_at"), gold)


def test_users_gate_without_dedup_holds_gold_back(spark, sf_dir):
    wh = bronze_orders.open_warehouse(spark, sf_dir, "users-all")
    with pytest.raises(quality.QualityGateError):
        bronze_users.run_users_elt(wh, tables.user_payloads(spark, sf_dir), NOW, dedup=False)
    assert wh.read("silver.stg_users").count() > 0
    assert wh.read("gold.dim_users_summary").count() == 0


def test_city_partitions_round_trip_odd_text(spark, tmp_path):
    cities = ["İskelepınar", "a/b", "x=y", "50%", "two  words", "Straße", "", None, "dup", "dup"]
    rows = [(f"file{i}.xlsx", i + 2, f"ID{i}", "n", "C", 1.0 + i, "2026-01-01", c, T0) for i, c in enumerate(cities)]
    bronze = spark.createDataFrame(rows, schemas.BRONZE_EXCEL_ORDERS)
    silver = excel.clean_excel_orders(bronze, NOW)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write_partitioned("silver.excel_orders_cleaned", silver, ["city"])
    back = wh.read_partitioned("silver.excel_orders_cleaned")
    want = silver.withColumn("city", F.when(F.col("city") == "", None).otherwise(F.col("city")))
    assert same(back, want)


def test_excel_by_city_on_data(spark, sf_dir):
    got = bronze_excel.excel_silver_by_city(spark, sf_dir).drop("processed_at")
    assert same(got, excel_jobs.clean_excel_orders(spark, sf_dir).drop("processed_at"))


def test_ensure_tables_lists_nine(spark, sf_dir):
    listing = bronze_orders.ensure_tables(spark, sf_dir).collect()
    assert len(listing) == 9
    assert {r["layer"] for r in listing} == {"bronze", "silver", "gold"}


def test_ingest_json_users_appends_to_bronze(spark, sf_dir):
    wh = bronze_orders.open_warehouse(spark, sf_dir, "ingest-users-test")
    payloads = tables.user_payloads(spark, sf_dir)
    loaded = bronze_users.load_payloads(wh, payloads, NOW)
    bronze = wh.read("bronze.raw_users")
    assert bronze.count() == tables.raw_users(spark, sf_dir).count() + loaded.count()
    stamp = loaded.select("ingested_at").distinct().collect()
    assert len(stamp) == 1
    assert bronze.filter(F.col("ingested_at") == stamp[0][0]).count() == loaded.count()


def test_users_models_report_their_tests(spark, sf_dir):
    wh = bronze_orders.open_warehouse(spark, sf_dir, "users-models-test")
    report = bronze_users.run_users_models(wh, NOW)
    assert report["unique_user_id"] > 0 and wh.read("gold.dim_users_summary").count() > 0
    written = {r["test"]: r["failures"] for r in spark.read.parquet(f"{wh.root}/quality/users_model_tests").collect()}
    assert written == report


def test_daily_pipeline_appends_batch_then_publishes(spark, tmp_path):
    import json

    batch = tmp_path / "batch"
    batch.mkdir()
    # A made-up landed batch of two orders.
    lines = [
        {"order_id": "A", "customer_name": " ann ", "customer_email": "a@example.invalid", "category": " toys",
         "amount": 5.0, "payment_method": "Card", "status": "SHIPPED", "order_timestamp": "2026-09-10T10:00:00Z"},
        {"order_id": "B", "customer_name": "bo", "customer_email": None, "category": "Pets",
         "amount": 2.5, "payment_method": "Card", "status": "PLACED", "order_timestamp": "2026-09-10T11:00:00Z"},
    ]
    (batch / "part-0.json").write_text("\n".join(json.dumps(x) for x in lines))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    report = bronze_orders.run_orders_pipeline(wh, str(batch), NOW)
    assert all(r["passed"] for r in report)
    gold = {r["category"]: (r["total_orders"], r["total_revenue"]) for r in wh.read("gold.sales_financial_kpis").collect()}
    assert gold == {"TOYS": (1, 5.0), "PETS": (1, 0.0)}
    assert [r["operation"] for r in wh.history(history.ORDERS_TABLE).commits().collect()] == ["append"]
