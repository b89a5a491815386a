"""The command line runs a job over a data folder and writes its result."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from strata import schemas
from strata.__main__ import JOBS, main
from strata.functions.stamps import round_money
from strata.jobs.publish import open_warehouse


def test_list_and_run(spark, sf_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "audit_access" in capsys.readouterr().out.split()
    out = str(tmp_path / "kpis")
    assert main(["run", "excel_kpis_by_load", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["excel_kpis_by_load"](spark, sf_dir).count()


def test_daily_runs_share_a_warehouse_and_report_a_failed_gate(spark, tmp_path):
    for name, schema in (("raw_orders", schemas.RAW_ORDERS), ("order_deletes", schemas.ORDER_DELETES),
                         ("table_snapshots", schemas.TABLE_SNAPSHOTS)):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    shared = str(tmp_path / "warehouse")
    totals = []
    # Batches made up for the test; the last one has a negative amount.
    for day, amount in enumerate((5.0, 7.0, -1.0)):
        batch = tmp_path / f"batch-{day}.json"
        batch.write_text(json.dumps({"order_id": f"A{day}", "category": "Toys", "amount": amount, "status": "SHIPPED",
                                     "order_timestamp": "2026-05-01T08:00:00+00:00"}))
        code = main(["daily-orders", str(tmp_path), str(batch), shared])
        rows = open_warehouse(spark, str(tmp_path), "read", shared).read("gold.sales_financial_kpis").collect()
        totals.append((code, rows[0]["total_orders"], rows[0]["total_revenue"]))
    assert totals == [(0, 1, 5.0), (0, 2, 12.0), (1, 2, 12.0)]


def test_half_cents_round_away_from_zero(spark):
    row = spark.range(1).select(*(round_money(F.lit(x)).alias(str(i)) for i, x in enumerate((0.125, -0.125, 2.625)))).first()
    assert tuple(row) == (0.13, -0.13, 2.63)
