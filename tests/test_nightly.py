"""The nightly run on one lasting warehouse, from the command line.  All tables and workbooks are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from strata import schemas
from strata.__main__ import main
from strata.jobs import nightly
from strata.jobs.publish import open_warehouse
from tests.test_sources import xlsx

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
NAMES = ("order_id", "customer_name", "category", "amount", "order_date", "city")


def workbook(*orders: tuple[str, float]) -> bytes:
    text = lambda ref, value: f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
    rows = ['<row r="1">' + "".join(text(f"{chr(65 + i)}1", name) for i, name in enumerate(NAMES)) + "</row>"]
    rows += [f'<row r="{n}">{text(f"A{n}", order_id)}{text(f"C{n}", "Toys")}<c r="D{n}"><v>{amount}</v></c></row>'
             for n, (order_id, amount) in enumerate(orders, 2)]
    return xlsx("".join(rows), [])


@pytest.fixture
def lake(spark, tmp_path):
    """One order, one user from an earlier load and one landed response with another user."""
    body = json.dumps([{"id": 2, "name": "Bo", "email": "b@x", "address": {"city": "Izmir"}}])
    rows = {
        "raw_orders": [(1, 11, "A", "n", "e", "Toys", 5.0, "Card", "SHIPPED", T0, T0)],
        "order_deletes": [],
        "table_snapshots": [(11, "bronze.orders", None, 1, T0, "append")],
        "raw_users": [(1, "Ann", "ann", "a@x", "Bursa", "Co", "2026-01-01T00:00:00")],
        "user_payloads": [(1, T0, "u", 200, body)],
    }
    for name, given in rows.items():
        spark.createDataFrame(given, schemas.INPUTS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    (tmp_path / "workbooks").mkdir()
    return tmp_path


def test_later_runs_continue_and_a_failed_gate_shows(spark, lake):
    sheets, house = lake / "workbooks", str(lake / "house")
    run = lambda: main(["nightly", str(lake), str(sheets), house])
    read = lambda table: open_warehouse(spark, str(lake), "read", house).read(table)
    counts = lambda: {t: read(t).count() for names in nightly.JOB_TABLES.values() for t in names}

    (sheets / "one.xlsx").write_bytes(workbook(("X1", 3.0), ("X2", 4.0)))
    assert run() == 0
    first = counts()
    assert list(first.values()) == [1, 1, 1, 2, 2, 1, 2, 2, 2]

    # The padded copy of an id fails the workbook gate; orders and users go on, and the users land again.
    (sheets / "two.xlsx").write_bytes(workbook((" X1", 100.0)))
    assert run() == 1
    assert counts() == first | {"bronze.excel_orders": 3, "silver.excel_orders_cleaned": 3, "bronze.raw_users": 3}
    assert [r["total_sales"] for r in read("gold.excel_sales_kpis").collect()] == [7.0]


def test_a_broken_workbook_does_not_stop_the_other_jobs(spark, lake):
    (lake / "workbooks" / "broken.xlsx").write_bytes(b"not a workbook")
    house = open_warehouse(spark, str(lake), "night", str(lake / "house"))
    payloads = spark.read.parquet(str(lake / "user_payloads.parquet"))
    with pytest.raises(ExceptionGroup, match="nightly run"):
        nightly.run_nightly(house, str(lake / "workbooks"), payloads, T0)
    assert house.read("gold.dim_users_summary").count() == 2 and house.read("bronze.excel_orders").count() == 0
