"""Silver/gold models and quality rules on small frames built here, including odd rows.

Names and e-mail addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import excel, orders, quality, users

NOW = dt.datetime(2026, 9, 10, 12, 0, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 9, 8, 10, 0, tzinfo=dt.timezone.utc)

BRONZE_ORDER = (
    "row_id bigint, snapshot_id bigint, order_id string, customer_name string, customer_email string, "
    "category string, amount double, payment_method string, status string, order_timestamp timestamp, "
    "ingested_at timestamp"
)


def order_rows(spark, rows):
    """rows: (row_id, order_id, name, category, amount, status, ingested_at)."""
    full = [
        (rid, 1, oid, name, f"user{rid}@example.invalid", cat, amt, "Card", st, T0, ing)
        for rid, oid, name, cat, amt, st, ing in rows
    ]
    return spark.createDataFrame(full, BRONZE_ORDER)


# Sample order batch: categories, amounts and statuses of the ten sample orders.
SAMPLE = [
    ("Electronics", 1250.0, "COMPLETED"), ("Apparel", 85.5, "COMPLETED"), ("Electronics", 450.0, "SHIPPED"),
    ("Home & Kitchen", 320.0, "COMPLETED"), ("Books", 42.0, "COMPLETED"), ("Apparel", 195.0, "CANCELLED"),
    ("Electronics", 2100.0, "SHIPPED"), ("Home & Kitchen", 115.0, "RETURNED"), ("Books", 68.0, "COMPLETED"),
    ("Electronics", 780.0, "COMPLETED"),
]


def sample_bronze(spark, loads=1):
    rows = []
    for load in range(loads):
        ing = T0 + dt.timedelta(days=load)
        for i, (cat, amt, st) in enumerate(SAMPLE):
            rows.append((load * 100 + i, f"ORD-{1001 + i}", f"Person {i}", cat, amt, st, ing))
    return order_rows(spark, rows)


def kpis(spark, bronze):
    got = orders.sales_financial_kpis(orders.clean_orders(bronze, NOW), NOW).collect()
    return {r["category"]: (r["total_orders"], r["successful_orders"], r["total_revenue"], r["avg_order_value"])
            for r in got}


def test_sample_orders_golden(spark):
    want = {
        "ELECTRONICS": (4, 4, 4580.0, 1145.0),
        "HOME & KITCHEN": (2, 1, 320.0, 320.0),
        "BOOKS": (2, 2, 110.0, 55.0),
        "APPAREL": (2, 1, 85.5, 85.5),
    }
    assert kpis(spark, sample_bronze(spark)) == want
    # A second load of the same batch: 20 bronze rows, 10 silver rows, same KPIs.
    twice = sample_bronze(spark, loads=2)
    assert twice.count() == 20
    assert orders.clean_orders(twice, NOW).count() == 10
    assert kpis(spark, twice) == want


def test_gold_ordered_by_revenue_nulls_last(spark):
    bronze = order_rows(spark, [
        (1, "A", "x", "Cheap", 1.0, "COMPLETED", T0),
        (2, "B", "x", "Dear", 99.0, "SHIPPED", T0),
        (3, "C", "x", "Void", None, "SHIPPED", T0),
    ])
    got = [r["category"] for r in orders.sales_financial_kpis(orders.clean_orders(bronze, NOW), NOW).collect()]
    assert got == ["DEAR", "CHEAP", "VOID"]


def test_null_status_and_null_amount(spark):
    bronze = order_rows(spark, [
        (1, "A", "x", "Misc", 10.0, None, T0),
        (2, "B", "x", "Void", None, "COMPLETED", T0),
    ])
    silver = orders.clean_orders(bronze, NOW)
    flags = {r["order_id"]: r["is_delivered"] for r in silver.collect()}
    assert flags == {"A": None, "B": True}
    got = kpis(spark, bronze)
    assert got["MISC"] == (1, 0, 0.0, None)
    assert got["VOID"] == (1, 1, None, None)


def test_status_is_exact_text(spark):
    bronze = order_rows(spark, [
        (1, "A", "x", "C", 5.0, "completed", T0),
        (2, "B", "x", "C", 5.0, "SHIPPED ", T0),
        (3, "D", "x", "C", 5.0, "SHIPPED", T0),
    ])
    flags = {r["order_id"]: r["is_delivered"] for r in orders.clean_orders(bronze, NOW).collect()}
    assert flags == {"A": False, "B": False, "D": True}


def test_latest_row_wins_and_ties_break_on_row_id(spark):
    later = T0 + dt.timedelta(days=1)
    bronze = order_rows(spark, [
        (1, "A", "x", "Old", 1.0, "PLACED", later),
        (2, "A", "x", "Old", 2.0, "PLACED", T0),
        (5, "A", "x", "New", 3.0, "SHIPPED", later),
        (7, None, "x", "N1", 4.0, "PLACED", T0),
        (8, None, "x", "N2", 5.0, "PLACED", T0),
        (9, "a", "x", "Lower", 6.0, "PLACED", T0),
        (10, "A ", "x", "Pad", 7.0, "PLACED", T0),
    ])
    got = {r["order_id"]: r["amount"] for r in orders.clean_orders(bronze, NOW).collect()}
    assert got == {"A": 3.0, None: 5.0, "a": 6.0, "A ": 7.0}


def test_names_and_categories_are_stripped_and_fully_upper_cased(spark):
    # Made-up names exercising full Unicode case mapping.
    bronze = order_rows(spark, [
        (1, "A", " \tstraße\r\n", "\nhome & kitchen ", 1.0, "PLACED", T0),
        (2, "B", "ıi", "x", 1.0, "PLACED", T0),
    ])
    got = {r["order_id"]: (r["customer_name"], r["category"]) for r in orders.clean_orders(bronze, NOW).collect()}
    assert got == {"A": ("STRASSE", "HOME & KITCHEN"), "B": ("II", "X")}


def test_rerun_is_stable(spark):
    bronze = sample_bronze(spark, loads=2).repartition(7)
    a = orders.clean_orders(bronze, NOW)
    b = orders.clean_orders(bronze.repartition(3, "category"), NOW)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_top1_per_key_plans_as_window_group_limit(spark):
    plan = orders.clean_orders(sample_bronze(spark), NOW)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "windowgrouplimit" in plan.lower()


# ------------------------------------------------------------------- quality
def ids_frame(spark, ids, col="order_id", typ="string"):
    return spark.createDataFrame([(i,) for i in ids], f"{col} {typ}")


def test_duplicate_keys_vs_surplus_rows_vs_repeated_values(spark):
    ids = ["1", "1", "1", None, None]
    dup = quality.check_duplicate_order_ids(ids_frame(spark, ids)).collect()[0]
    assert (dup["rule"], dup["failures"], dup["passed"]) == ("unique_order_id", 2, False)
    users_df = spark.createDataFrame([(1, "e"), (1, "e"), (1, "e"), (None, "e"), (None, "e")],
                                     "user_id int, email_address string")
    integ = quality.check_user_integrity(users_df).collect()[0]
    assert (integ["dup_ids"], integ["null_emails"], integ["passed"]) == (4, 0, False)
    uniq = quality.check_unique_user_ids(users_df).collect()
    assert [(r["user_id"], r["occurrences"]) for r in uniq] == [(1, 3)]


def test_positive_amount_rules(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", -1.0), ("c", None), ("d", 5.0)], "order_id string, amount double")
    assert quality.check_positive_amounts(df).collect()[0]["failures"] == 2
    rows = {r["rule"]: r["failures"] for r in quality.check_excel_orders(df).collect()}
    assert rows == {"unique_order_id": 0, "positive_amount": 3}


def test_gate_passes_on_empty_and_raises_with_full_report(spark):
    empty = spark.createDataFrame([], schemas.SILVER_ORDERS)
    assert all(r["passed"] for r in quality.enforce(quality.orders_gate_report(empty)))
    bad = spark.createDataFrame([("a", -1.0), ("a", 2.0)], "order_id string, amount double")
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(quality.orders_gate_report(bad))
    assert "positive_amount=1" in str(err.value) and "unique_order_id=1" in str(err.value)
    assert len(err.value.report) == 2


def test_not_null_tests(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (2, "")], "user_id int, email_address string")
    got = {r["column_name"]: (r["failures"], r["passed"]) for r in quality.check_not_null_users(df).collect()}
    assert got == {"user_id": (1, False), "email_address": (1, False)}


# ----------------------------------------------------------------- workbooks
SHEET = (
    "file_name string, sheet_row bigint, order_id string, customer_name string, category string, "
    "amount double, order_date string, city string, ingested_at timestamp"
)

# Sample workbook: ten orders, every order date 2026-09-10.
WORKBOOK = [
    ("Electronics", 2500.0, "Istanbul"), ("Electronics", 1800.0, "Izmir"), ("Electronics", 3200.0, "Istanbul"),
    ("Electronics", 1450.0, "Bursa"), ("Home", 350.5, "Ankara"), ("Home", 450.0, "Izmir"),
    ("Apparel", 120.0, "Bursa"), ("Apparel", 210.0, "Ankara"), ("Books", 75.0, "Antalya"),
    ("Books", 95.0, "Istanbul"),
]


def sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET)


def test_workbook_golden_and_raw_kpis(spark):
    rows = [("w.xlsx", i + 2, f"XL-{i}", f"Person {i}", c, a, "2026-09-10", city, T0)
            for i, (c, a, city) in enumerate(WORKBOOK)]
    bronze = sheet(spark, rows)
    silver = excel.clean_excel_orders(bronze, NOW)
    got = {r["category"]: (r["total_orders"], r["total_sales"], r["avg_order_value"], r["top_city"])
           for r in excel.excel_sales_kpis(silver, NOW).collect()}
    assert got == {
        "Electronics": (4, 8950.0, 2237.5, "Izmir"),
        "Home": (2, 800.5, 400.25, "Izmir"),
        "Apparel": (2, 330.0, 165.0, "Bursa"),
        "Books": (2, 170.0, 85.0, "Istanbul"),
    }
    raw = {r["category"]: r["total_orders"] for r in excel.excel_sales_kpis_raw(bronze, NOW).collect()}
    assert raw == {"Electronics": 4, "Home": 2, "Apparel": 2, "Books": 2}


def test_workbook_rank_before_filter_and_trim(spark):
    later = T0 + dt.timedelta(days=7)
    bronze = sheet(spark, [
        ("a.xlsx", 2, "X1", "n", "C", 10.0, "2026-01-01", " Bursa", T0),
        ("b.xlsx", 2, "X1", "n", "C", -1.0, "2026-01-01 00:00:00", "Bursa", later),
        ("a.xlsx", 3, " A", "n", "C", 5.0, "2026-01-02 00:00:00", "x", T0),
        ("a.xlsx", 4, "A", "n", "C", 6.0, None, "x", T0),
        ("a.xlsx", 5, "R", "n", "C", 1.0, "2026-01-03", "x", T0),
        ("a.xlsx", 9, "R", "n", "C", 2.0, "2026-01-03", "x", T0),
    ])
    silver = excel.clean_excel_orders(bronze, NOW)
    got = sorted((r["order_id"], r["amount"], r["order_date"]) for r in silver.collect())
    assert got == [("A", 5.0, dt.date(2026, 1, 2)), ("A", 6.0, None), ("R", 2.0, dt.date(2026, 1, 3))]
    report = {r["rule"]: r["failures"] for r in quality.check_excel_orders(silver).collect()}
    assert report == {"unique_order_id": 1, "positive_amount": 0}


def test_top_city_is_greatest_text_with_padding_in_raw(spark):
    bronze = sheet(spark, [
        ("a.xlsx", 2, "1", "n", "C", 1.0, "2026-01-01", "\tZebra", T0),
        ("a.xlsx", 3, "2", "n", "C", 1.0, "2026-01-01", "Apple", T0),
        ("a.xlsx", 4, "3", "n", "C", None, "2026-01-01", None, T0),
    ])
    got = excel.excel_sales_kpis_raw(bronze, NOW).collect()[0]
    assert got["top_city"] == "Apple" and got["total_sales"] == 2.0 and got["total_orders"] == 3


# --------------------------------------------------------------------- users
RAW_USER = "id bigint, name string, username string, email string, city string, company_name string, ingested_at string"


def test_users_dedup_and_cleaning(spark):
    # Made-up users.
    raw = spark.createDataFrame([
        (1, " Ann ", "ann", " ANN@X.example ", " Oslo", "Acme", "2026-01-05T03:00:00"),
        (1, "Ann", "ann", "new@x.example", "Bergen ", "Acme", "2026-02-05T03:00:00.5"),
        (0, "Nobody", "", "", "", "", "2026-01-05T03:00:00"),
        (0, "Nobody", "", "", "", "", "2026-01-05T03:00:00"),
        (None, "Lost", "l", "l@x.example", "Oslo", "Acme", "2026-01-05T03:00:00"),
        (2, "Bo", "bo", "None", "None", "None", "2026-01-05T03:00:00"),
    ], RAW_USER)
    got = {r["user_id"]: (r["full_name"], r["email_address"], r["city"]) for r in users.stg_users(raw, NOW).collect()}
    assert got == {1: ("Ann", "new@x.example", "Bergen"), 0: ("Nobody", "", ""), 2: ("Bo", "none", "None")}
    assert users.stg_users_all(raw, NOW).count() == 5
    detailed = users.stg_users_detailed(raw, NOW).filter(F.col("user_id") == 1).orderBy("ingested_at").collect()
    assert [r["ingested_at"] for r in detailed] == [dt.datetime(2026, 1, 5, 3), dt.datetime(2026, 2, 5, 3, 0, 0, 500000)]
    summary = {r["city"]: (r["total_users"], r["unique_companies"])
               for r in users.users_summary(users.stg_users(raw, NOW), NOW).collect()}
    assert summary == {"Bergen": (1, 1), "": (1, 1), "None": (1, 1)}


def test_users_tie_break_on_text(spark):
    raw = spark.createDataFrame([
        (5, "Amy", "a", "a@x", "Oslo", "Acme", "2026-01-05T03:00:00"),
        (5, "Zed", "z", "z@x", "Oslo", "Acme", "2026-01-05T03:00:00"),
        (5, None, "n", "n@x", "Oslo", "Acme", "2026-01-05T03:00:00"),
    ], RAW_USER)
    assert users.stg_users(raw, NOW).collect()[0]["full_name"] == "Zed"


def test_approx_summary_close_to_exact(spark):
    rows = [(i, f"u{i}", "u", "e", f"city{i % 3}", f"co{i % 250}", "2026-01-05T03:00:00") for i in range(3000)]
    raw = spark.createDataFrame(rows, RAW_USER)
    silver = users.stg_users(raw, NOW)
    exact = {r["city"]: r["unique_companies"] for r in users.users_summary(silver, NOW).collect()}
    approx = {r["city"]: r["unique_companies"] for r in users.users_summary_approx(silver, NOW).collect()}
    for city, n in exact.items():
        assert abs(approx[city] - n) <= max(1, 0.05 * n)
