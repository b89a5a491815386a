"""Runnable access-audit queries over ``access_requests`` and ``access_rules``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import runtime
from strata.plans import access
from strata.sources import tables


def _inputs(spark: SparkSession, data_dir: str):
    runtime.prepare(spark)
    return tables.access_requests(spark, data_dir), tables.access_rules(spark, data_dir)


def audit_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request labelled allow or deny, with level and deciding rule."""
    requests, rules = _inputs(spark, data_dir)
    return access.audit_access(requests, rules)


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision matrix: every known user x known table x the five privileges."""
    requests, rules = _inputs(spark, data_dir)
    return access.effective_privileges(requests, rules)


def denied_requests_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied requests per user and schema, split by where they were stopped."""
    requests, rules = _inputs(spark, data_dir)
    return access.denied_requests_by_user(access.label_requests(requests, rules))


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many logged requests each rule decided, allowed and denied."""
    requests, rules = _inputs(spark, data_dir)
    return access.rule_hit_counts(access.label_requests(requests, rules), rules)


def schema_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema ownership for every (user, catalog, schema) seen in the log."""
    requests, rules = _inputs(spark, data_dir)
    return access.schema_ownership(requests, rules)


def access_requests_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that arrived an hour or more after they were made, per user and day."""
    runtime.prepare(spark)
    return access.late_requests(tables.access_requests(spark, data_dir), tables.access_arrivals(spark, data_dir))


# ------------------------------------------------------------------ result SQL
# DuckDB SQL over ``access_requests`` and ``access_rules``, used to test the
# queries above.  Matching joins every request with every rule of a level and
# keeps the first-ranked match.
def _match(value: str, pattern: str) -> str:
    return f"({pattern} IS NULL OR coalesce(regexp_full_match({value}, {pattern}), false))"


def _first_rule(source: str, level: str, dims: list[tuple[str, str]]) -> str:
    cond = " AND ".join(_match(f"q.{v}", f"r.{p}") for v, p in dims)
    return f"""
SELECT k, rule_id FROM (
  SELECT q.k, r.rule_id, row_number() OVER (PARTITION BY q.k ORDER BY r.rule_order, r.rule_id) AS rn
  FROM ({source}) q JOIN access_rules r ON r.level = '{level}' AND {cond})
WHERE rn = 1
"""


_CATALOG_DIMS = [("user_name", "user_pattern"), ("catalog_name", "catalog_pattern")]
_SCHEMA_DIMS = _CATALOG_DIMS + [("schema_name", "schema_pattern")]
_TABLE_DIMS = _SCHEMA_DIMS + [("table_name", "table_pattern")]


def labelled_sql(source: str) -> str:
    """``source`` (with a unique key ``k``) plus decision, level and rule_id."""
    return f"""
WITH q AS ({source}),
cat AS ({_first_rule('q', 'catalog', _CATALOG_DIMS)}),
tab AS ({_first_rule('q', 'table', _TABLE_DIMS)}),
j AS (
  SELECT q.*, cr.rule_id AS cat_id, cr.allow AS cat_allow, tr.rule_id AS tab_id, tr.privileges AS privs,
         (cr.rule_id IS NULL OR cr.allow IS NULL OR cr.allow NOT IN ('all', 'read-only')
          OR (cr.allow = 'read-only' AND (q.privilege IS NULL OR q.privilege <> 'SELECT'))) AS at_catalog
  FROM q LEFT JOIN cat ON cat.k = q.k LEFT JOIN access_rules cr ON cr.rule_id = cat.rule_id
         LEFT JOIN tab ON tab.k = q.k LEFT JOIN access_rules tr ON tr.rule_id = tab.rule_id)
SELECT * EXCLUDE (cat_id, cat_allow, tab_id, privs, at_catalog),
  CASE WHEN at_catalog OR tab_id IS NULL THEN 'deny'
       WHEN privilege IS NOT NULL AND coalesce(list_contains(privs, privilege), false) THEN 'allow'
       ELSE 'deny' END AS decision,
  CASE WHEN at_catalog THEN 'catalog' ELSE 'table' END AS level,
  CASE WHEN at_catalog THEN cat_id ELSE tab_id END AS rule_id
FROM j
"""


_LABELLED_REQUESTS_SQL = labelled_sql("SELECT *, request_id AS k FROM access_requests")

AUDIT_ACCESS_SQL = f"SELECT request_id, decision, level, rule_id FROM ({_LABELLED_REQUESTS_SQL})"

EFFECTIVE_PRIVILEGES_SQL = "SELECT user_name, catalog_name, schema_name, table_name, privilege, decision, level, rule_id FROM (" + labelled_sql("""
SELECT u.user_name, t.catalog_name, t.schema_name, t.table_name, p.privilege,
       row_number() OVER () AS k
FROM (SELECT DISTINCT user_name FROM access_requests) u,
     (SELECT DISTINCT catalog_name, schema_name, table_name FROM access_requests
      WHERE catalog_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL) t,
     (SELECT unnest(['SELECT', 'INSERT', 'DELETE', 'UPDATE', 'OWNERSHIP']) AS privilege) p
""") + ")"

DENIED_REQUESTS_BY_USER_SQL = f"""
SELECT user_name, schema_name, count(*) AS requests, count(*) FILTER (WHERE decision = 'deny') AS denied,
       count(*) FILTER (WHERE decision = 'deny' AND level = 'catalog') AS denied_at_catalog
FROM ({_LABELLED_REQUESTS_SQL}) GROUP BY user_name, schema_name
"""

RULE_HIT_COUNTS_SQL = f"""
WITH l AS ({_LABELLED_REQUESTS_SQL})
SELECT r.rule_id, r.level, count(l.k) AS decided, count(l.k) FILTER (WHERE l.decision = 'allow') AS allowed,
       count(l.k) FILTER (WHERE l.decision = 'deny') AS denied
FROM access_rules r LEFT JOIN l ON l.rule_id = r.rule_id GROUP BY r.rule_id, r.level
UNION ALL
SELECT NULL, NULL, count(*), count(*) FILTER (WHERE decision = 'allow'), count(*) FILTER (WHERE decision = 'deny')
FROM l WHERE rule_id IS NULL
"""

SCHEMA_OWNERSHIP_SQL = f"""
WITH q AS (SELECT *, row_number() OVER () AS k FROM (
  SELECT DISTINCT user_name, catalog_name, schema_name FROM access_requests
  WHERE user_name IS NOT NULL AND catalog_name IS NOT NULL AND schema_name IS NOT NULL)),
cat AS ({_first_rule('q', 'catalog', _CATALOG_DIMS)}),
sch AS ({_first_rule('q', 'schema', _SCHEMA_DIMS)})
SELECT q.user_name, q.catalog_name, q.schema_name,
       CASE WHEN cr.allow = 'all' AND sr.rule_id IS NOT NULL THEN sr.owner ELSE false END AS is_owner,
       CASE WHEN cr.allow = 'all' THEN sr.rule_id END AS rule_id
FROM q LEFT JOIN cat ON cat.k = q.k LEFT JOIN access_rules cr ON cr.rule_id = cat.rule_id
       LEFT JOIN sch ON sch.k = q.k LEFT JOIN access_rules sr ON sr.rule_id = sch.rule_id
"""

ACCESS_REQUESTS_LATE_SQL = """
SELECT user_name, CAST(requested_at AS DATE) AS request_date, count(*) AS late_requests,
       count(*) FILTER (WHERE arrived_at >= requested_at + INTERVAL 24 HOUR) AS late_by_a_day,
       max(arrived_at) AS last_arrived_at
FROM access_requests JOIN access_arrivals USING (request_id)
WHERE arrived_at >= requested_at + INTERVAL 1 HOUR GROUP BY ALL
"""
