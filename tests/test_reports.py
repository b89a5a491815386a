"""Reports over several loads: versions, moves, late data, reloads and months.  Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import schemas
from strata.plans import access, excel, history, orders, quality, sales, users

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
day = lambda n, **more: T0 + dt.timedelta(days=n, **more)


def test_texts_that_return_start_a_new_version(spark):
    load = lambda n: f"2026-0{n}-01T00:00:00" + (".500000" if n % 2 else "")
    row = lambda id, city, n, name="Ann", email="A@x": (id, name, "u", email, city, "Co", load(n))
    rows = [
        row(1, "Bursa", 1), row(1, " Bursa ", 2, email=" a@X"), row(1, "Izmir", 3), row(1, "Bursa", 5),  # not in load 4
        row(1, "Adana", 5), row(1, "Bursa", 5),  # in one load the greatest texts count
        row(2, None, 1), row(2, None, 2), row(2, "", 3), (None, "No", "u", "id", "X", "Co", load(1)),
    ]
    bronze = spark.createDataFrame(rows, schemas.RAW_USERS)
    got = users.users_history(bronze)
    at = lambda n: dt.datetime(2026, n, 1, microsecond=500_000 if n % 2 else 0)
    assert sorted((r["user_id"], r["valid_from"], r["city"], r["valid_to"], r["is_current"]) for r in got.collect()) == [
        (1, at(1), "Bursa", at(3), False), (1, at(3), "Izmir", at(5), False), (1, at(5), "Bursa", None, True),
        (2, at(1), None, at(3), False), (2, at(3), "", None, True)]
    current = got.where("is_current").select("user_id", "full_name", "email_address", "city", "company_name")
    silver = users.stg_users(bronze, T0).select(*current.columns)
    assert current.exceptAll(silver).isEmpty() and silver.exceptAll(current).isEmpty()


def test_a_late_replay_counts_as_a_move_back(spark):
    delivered = [("A", "PLACED", 0), ("A", "placed ", 1), ("A", "SHIPPED", 2), ("A", "PLACED", 4), ("A", "SHIPPED", 5),
                 ("B", "PLACED", 0), ("B", "SHIPPED", 3), ("C", "PLACED", 0), (None, "PLACED", 0), (None, "SHIPPED", 1),
                 ("D", "PLACED", 1), ("D", None, 2), ("D", "RETURNED", 1)]  # the last row of a delivery counts
    rows = [(i, 1, oid, "n", "e", "C", 1.0, "Card", status, T0, day(n)) for i, (oid, status, n) in enumerate(delivered)]
    got = orders.order_status_moves(spark.createDataFrame(rows, schemas.RAW_ORDERS)).collect()
    assert sorted(tuple(r) for r in got) == [("PLACED", "SHIPPED", 3, 2, (48 + 24 + 72) / 3), ("SHIPPED", "PLACED", 1, 1, 48.0)]


def test_exactly_an_hour_and_a_day_are_late(spark):
    delays = [("a", 0, dict(minutes=59, seconds=59)), ("a", 0, dict(hours=1)), ("a", 0, dict(hours=23, minutes=59)),
              ("a", 0, dict(hours=24)), ("a ", 0, dict(hours=2)), ("a", 1, dict(hours=2)), ("b", 0, dict(seconds=5))]
    asked = [(i, day(n, hours=23), user, "c", "s", "t", "SELECT") for i, (user, n, _) in enumerate(delays)]
    asked.append((99, T0, "never arrived", "c", "s", "t", "SELECT"))
    came = [(i, day(n, hours=23) + dt.timedelta(**delay)) for i, (_, n, delay) in enumerate(delays)]
    got = access.late_requests(spark.createDataFrame(asked, schemas.ACCESS_REQUESTS), spark.createDataFrame(came, schemas.ACCESS_ARRIVALS))
    rows = got.withColumn("last_arrived_at", F.date_format("last_arrived_at", "dd HH:mm")).collect()
    assert sorted((r[0], r[1].day, *r[2:]) for r in rows) == [
        ("a", 1, 3, 1, "02 23:00"), ("a", 2, 1, 0, "03 01:00"), ("a ", 1, 1, 0, "02 01:00")]


COMMITS = [(10, 1, "append"), (20, 2, "delete"), (30, 3, "append"), (40, 4, "delete"), (50, 5, "append")]


def reloads(spark):
    commits = [(s, history.EXCEL_TABLE, s - 10 or None, n, day(n), op) for s, n, op in COMMITS]
    commits.append((60, history.ORDERS_TABLE, None, 9, T0, "append"))
    read = [(10, "a", 5.0), (10, "a", None), (10, "b", -1.0), (50, "b", 0.0), (50, "b", 2.0), (99, "b", 1.0), (60, "b", 1.0)]
    rows = [(i, s, name, i, f"O{i}", "n", "C", amount, None, None, T0) for i, (s, name, amount) in enumerate(read)]
    return spark.createDataFrame(rows, schemas.EXCEL_ORDER_LOG), spark.createDataFrame(commits, schemas.TABLE_SNAPSHOTS)


def test_reloads_are_summed_up_also_when_empty(spark):
    got = history.reload_summaries(*reloads(spark)).collect()
    assert {(r["snapshot_id"], r["file_name"], r["loaded_rows"], r["bad_amounts"]) for r in got} == {
        (10, None, 3, 2), (10, "a", 2, 1), (10, "b", 1, 1), (30, None, 0, 0), (50, None, 2, 1), (50, "b", 2, 1)}
    assert len(got) == 6


def test_a_delete_commit_empties_a_reloaded_table(spark):
    rows, commits = reloads(spark)
    held = {s: history.rows_of(rows, history.reload_snapshots(commits, s)).count() for s, _, _ in COMMITS}
    assert held == {10: 3, 20: 0, 30: 0, 40: 0, 50: 2}
    assert history.before_latest_delete(commits) == 30


def test_failing_rows_name_their_source_and_agree_with_the_gates(spark):
    bronze = [(7, 1, "A", " x ", "e", "C", 5.0, "Card", "PLACED", T0, T0), (8, 1, "A", "x", "e", "C", -5.0, "Card", "PLACED", T0, day(1)),
              (9, 1, None, "x", "e", "C", 0.0, "Card", "PLACED", T0, T0), (10, 1, "B", "x", "e", "C", None, "Card", "PLACED", T0, T0)]
    sheet = [("f", 2, " A", "n", "C", 1.0, None, None, T0), ("f", 3, "A", "n", "C", 2.0, None, None, T0),
             ("g", 2, "A\t", "n", "C", 0.0, None, None, T0), ("g", 3, "B", "n", "C", 4.0, None, None, T0)]
    silver = orders.clean_orders(spark.createDataFrame(bronze, schemas.RAW_ORDERS), T0, "row_id")
    silver_excel = excel.clean_excel_orders(spark.createDataFrame(sheet, schemas.SHEET_ROWS), T0, "file_name", "sheet_row")
    got = quality.gate_failure_rows(silver, silver_excel).select("order_id", "amount", "file_name", "source_row").collect()
    assert {tuple(r) for r in got} == {("A", -5.0, None, 8), (None, 0.0, None, 9), ("A", 1.0, "f", 2), ("A", 2.0, "f", 3)}
    failures = lambda report: {r["rule"]: r["failures"] for r in report.collect()}
    assert failures(quality.orders_gate_report(silver))["positive_amount"] == 2
    assert failures(quality.check_excel_orders(silver_excel))["unique_order_id"] == 1


def test_months_channels_and_half_cents(spark):
    online = [("toys", 0.125, True, day(30, hours=23)), (" Toys", None, True, T0), ("TOYS", 9.0, False, T0), (None, 1.005, True, None)]
    silver = spark.createDataFrame(online, "category string, amount double, is_delivered boolean, order_timestamp timestamp")
    workbook = spark.createDataFrame(
        [("Toys", -0.125, dt.date(2026, 1, 31)), ("toys", 1.0, dt.date(2026, 2, 1)), ("toys", 0.0, None)],
        "category string, amount double, order_date date")
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert {tuple(r) for r in sales.monthly_sales(silver, workbook).collect()} == {
        (jan, "TOYS", "online", 2, 0.13), (None, None, "online", 1, 1.01), (jan, "TOYS", "workbook", 1, -0.13),
        (feb, "TOYS", "workbook", 1, 1.0), (None, "TOYS", "workbook", 1, 0.0)}
    nothing = silver.where("amount IS NULL")
    assert sales.monthly_sales(nothing, workbook.limit(0)).collect()[0]["total_sales"] is None


def test_customers_who_come_back_are_counted_by_month(spark):
    at = lambda month, day=1: dt.datetime(2026, month, day, 23, 59, tzinfo=dt.timezone.utc)
    bought = [(" Ann@x", 1.005, at(1, 31)), ("ann@X\t", 2.0, at(1)), ("ann@x", None, at(3)),  # one customer, away in February
              ("bo@x", 5.0, at(1)), ("bo@x", 7.0, at(3, 31)), ("cy@x", None, at(3)),
              (None, 9.0, at(1)), (" ", 9.0, at(1)), ("dee@x", 9.0, None)]
    rows = [(i, 1, f"O{i}", "n", email, "C", amount, "Card", "SHIPPED", time, T0) for i, (email, amount, time) in enumerate(bought)]
    rows += [(90, 1, "O90", "n", "ann@x", "C", 50.0, "Card", "PLACED", at(2), T0),
             (91, 1, "O3", "n", "bo@x", "C", 4.0, "Card", "SHIPPED", at(1), day(1))]  # delivered again, with another amount
    silver = orders.clean_orders(spark.createDataFrame(rows, schemas.RAW_ORDERS), T0, "customer_email")
    assert sorted(tuple(r) for r in sales.customer_cohorts(silver).collect()) == [
        (dt.date(2026, 1, 1), 0, 2, 2, 7.01), (dt.date(2026, 1, 1), 2, 2, 2, 7.0), (dt.date(2026, 3, 1), 0, 1, 1, None)]
