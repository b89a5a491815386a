"""Property tests: the latest-row rules against a plain-Python brute force on random rows
(made up for the tests) with NULL and padded ids, ties and repeated loads."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import orders, users

NOW = dt.datetime(2026, 9, 10, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2026, 1, 1)

ORDER_ROW = st.tuples(
    st.sampled_from(["A", "A ", "a", "B", None]),
    st.sampled_from(["Toys", " toys\t", None]),
    st.one_of(st.none(), st.sampled_from([0.0, -1.5, 2.25, 10.0])),
    st.sampled_from(["COMPLETED", "SHIPPED", "completed", None]),
    st.integers(min_value=0, max_value=3),
)
USER_ROW = st.tuples(
    st.sampled_from([1, 2, 0, None]),
    st.sampled_from(["Ann", "Bo", None, " Ann"]),
    st.sampled_from(["x@e", "Y@E ", None]),
    st.sampled_from(["2026-01-05T03:00:00", "2026-02-05T03:00:00.5", "2026-02-05T03:00:00"]),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ORDER_ROW, min_size=1, max_size=25))
def test_clean_orders_keeps_latest_row_per_exact_id(spark, rows):
    data = [(i, 1, oid, "n", "e", cat, amt, "Card", status, T0, T0 + dt.timedelta(days=day))
            for i, (oid, cat, amt, status, day) in enumerate(rows)]
    bronze = spark.createDataFrame(
        data,
        "row_id bigint, snapshot_id bigint, order_id string, customer_name string, customer_email string, "
        "category string, amount double, payment_method string, status string, order_timestamp timestamp_ntz, "
        "ingested_at timestamp_ntz",
    )
    best: dict = {}
    for r in data:
        k = r[2]
        if k not in best or (r[10], r[0]) > (best[k][10], best[k][0]):
            best[k] = r
    want = [
        (k, (r[5].strip(" \t").upper() if r[5] is not None else None), r[6],
         None if r[8] is None else r[8] in ("COMPLETED", "SHIPPED"))
        for k, r in best.items()
    ]
    got = [
        (x["order_id"], x["category"], x["amount"], x["is_delivered"])
        for x in orders.clean_orders(bronze, NOW).collect()
    ]
    assert sorted(got, key=str) == sorted(want, key=str)


@SETTINGS
@given(st.lists(USER_ROW, min_size=1, max_size=25))
def test_stg_users_keeps_latest_text_stamp_then_greatest_text(spark, rows):
    data = [(uid, name, "u", email, "c", "co", ing) for uid, name, email, ing in rows]
    raw = spark.createDataFrame(
        data, "id bigint, name string, username string, email string, city string, company_name string, "
              "ingested_at string")

    def rank(r):
        # Text compared by code point, NULL lowest.
        return (r[6], (r[1] is not None, r[1] or ""), (r[3] is not None, r[3] or ""))

    best: dict = {}
    for r in data:
        if r[0] is None:
            continue
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    want = [(k, None if r[1] is None else r[1].strip(),
             None if r[3] is None else r[3].strip().lower()) for k, r in best.items()]
    got = [(x["user_id"], x["full_name"], x["email_address"]) for x in users.stg_users(raw, NOW).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
