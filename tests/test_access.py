"""Access audit: decisions under a small policy, pattern semantics, and agreement
of the compiled and join strategies.

The policy, its users and its tables are those of a museum made up for the tests.
"""

from __future__ import annotations

import pytest

from strata import schemas
from strata.plans import access

RULES = [
    # Interns stay out of the archive and read elsewhere; curators read everywhere; all others use the museum.
    (10, "catalog", 1, r"intern_\d+", "archive", None, None, None, "none", None),
    (11, "catalog", 2, r"intern_\d+|curator", ".*", None, None, None, "read-only", None),
    (12, "catalog", 3, None, "museum", None, None, None, "all", None),
    # Refunds are read-only for everyone, before the cashiers' wider rule.
    (20, "table", 1, None, "museum", "tickets", "refunds", ["SELECT"], None, None),
    (21, "table", 2, "cashier_.*", "museum", "tickets", None, ["SELECT", "INSERT"], None, None),
    (22, "table", 3, "curator", None, "art|loans", ".*", ["SELECT", "UPDATE"], None, None),
    (23, "table", 4, r"intern_\d+", None, "art", "paintings", ["SELECT"], None, None),
    (24, "table", 5, "cashier_.*", None, "art", None, [], None, None),
    (30, "schema", 1, "cashier_.*", None, "tickets", None, None, None, True),
    (31, "schema", 2, None, None, "art", None, None, None, False),
]

#: Request and the expected decision, level and rule.
CASES = [
    (("intern_7", "archive", "art", "paintings", "SELECT"), ("deny", "catalog", 10)),
    (("intern_7", "museum", "art", "paintings", "SELECT"), ("allow", "table", 23)),
    (("intern_7", "museum", "art", "paintings", "UPDATE"), ("deny", "catalog", 11)),
    (("intern_x", "museum", "art", "paintings", "SELECT"), ("deny", "table", None)),
    (("cashier_a", "museum", "tickets", "refunds", "INSERT"), ("deny", "table", 20)),
    (("cashier_a", "museum", "tickets", "sales", "INSERT"), ("allow", "table", 21)),
    (("cashier_a", "museum", "art", "paintings", "SELECT"), ("deny", "table", 24)),
    (("curator", "museum", "art", "frames", "SELECT"), ("allow", "table", 22)),
    (("curator", "archive", "loans", "lenders", "SELECT"), ("allow", "table", 22)),
    (("cashier_a", "archive", "tickets", "sales", "SELECT"), ("deny", "catalog", None)),
    (("visitor", "museum", "tickets", "refunds", "SELECT"), ("allow", "table", 20)),
    (("cashier_a", "museum", "tickets", None, "INSERT"), ("allow", "table", 21)),
    (("cashier_a", "museum", None, "sales", "SELECT"), ("deny", "table", None)),
    (("cashier_a", "museum", "tickets", "sales", None), ("deny", "table", 21)),
    (("cashier_a", "museum", "tickets", "sales", "insert"), ("deny", "table", 21)),
    (("curator ", "archive", "loans", "lenders", "SELECT"), ("deny", "catalog", None)),
    (("curator\n", "archive", "loans", "lenders", "SELECT"), ("deny", "catalog", None)),
    (("curator", "museum", "art", "frames", None), ("deny", "catalog", 11)),
]


@pytest.fixture(scope="module")
def frames(spark):
    rules = spark.createDataFrame(RULES, schemas.ACCESS_RULES)
    reqs = spark.createDataFrame(
        [(i, None, *request) for i, (request, _) in enumerate(CASES)],
        schemas.ACCESS_REQUESTS,
    )
    return reqs, rules


@pytest.mark.parametrize("force_join", [False, True])
def test_decisions(frames, force_join):
    reqs, rules = frames
    got = {r["request_id"]: (r["decision"], r["level"], r["rule_id"])
           for r in access.audit_access(reqs, rules, force_join=force_join).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(CASES)}


def test_whole_match_needs_the_whole_value(spark):
    df = spark.createDataFrame([("ab",), ("ab\n",), ("xab",), (None,)], "v string")
    got = [r[0] for r in df.select(access.whole_match(df["v"], "a.")).collect()]
    assert got == [True, False, False, False]


@pytest.mark.parametrize("force_join", [False, True])
def test_schema_ownership(frames, force_join):
    reqs, rules = frames
    got = {(r["user_name"], r["catalog_name"], r["schema_name"]): (r["is_owner"], r["rule_id"])
           for r in access.schema_ownership(reqs, rules, force_join=force_join).collect()}
    assert got[("cashier_a", "museum", "tickets")] == (True, 30)
    assert got[("cashier_a", "museum", "art")] == (False, 31)
    assert got[("visitor", "museum", "tickets")] == (False, None)
    # Neither a refused nor a read-only entry to the catalog lets a schema rule decide.
    assert got[("cashier_a", "archive", "tickets")] == got[("curator", "museum", "art")] == (False, None)


def test_matrix_and_counts(frames):
    reqs, rules = frames
    matrix = access.effective_privileges(reqs, rules)
    users = reqs.select("user_name").distinct().count()
    tables = reqs.select("catalog_name", "schema_name", "table_name").dropna().distinct().count()
    assert matrix.count() == users * tables * 5
    assert matrix.dropDuplicates(["user_name", "catalog_name", "schema_name", "table_name", "privilege"]).count() \
        == matrix.count()
    labelled = access.label_requests(reqs, rules)
    hits = {r["rule_id"]: (r["decided"], r["allowed"], r["denied"])
            for r in access.rule_hit_counts(labelled, rules).collect()}
    assert hits[None] == (5, 0, 5)
    assert hits[30] == (0, 0, 0)
    assert hits[20] == (2, 1, 1)
    assert sum(v[0] for v in hits.values()) == len(CASES)
    by_user = {(r["user_name"], r["schema_name"]): (r["requests"], r["denied"], r["denied_at_catalog"])
               for r in access.denied_requests_by_user(labelled).collect()}
    assert by_user[("cashier_a", "tickets")] == (6, 4, 1)
    assert by_user[("curator", "art")] == (2, 1, 1)
