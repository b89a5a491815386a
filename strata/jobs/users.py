"""Runnable user queries over ``raw_users`` (bronze users)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import runtime
from strata.jobs.publish import publish
from strata.plans import quality, users
from strata.sources import tables


SILVER_USERS = "silver.stg_users"
GOLD_USERS = "gold.dim_users_summary"


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    runtime.prepare(spark)
    return tables.raw_users(spark, data_dir)


def _silver(spark: SparkSession, data_dir: str, model) -> DataFrame:
    now = runtime.run_time()
    return publish(spark, data_dir, SILVER_USERS, lambda wh: model(_bronze(spark, data_dir), now), replace=True)


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated silver users; replaces ``silver.stg_users`` and returns its rows."""
    return _silver(spark, data_dir, users.stg_users)


def stg_users_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver users, every loaded row with an id; replaces ``silver.stg_users``."""
    return _silver(spark, data_dir, users.stg_users_all)


def stg_users_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detailed silver users model with username and typed load time; replaces ``silver.stg_users``."""
    return _silver(spark, data_dir, users.stg_users_detailed)


def users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a user that the loads show, and when it held."""
    return users.users_history(_bronze(spark, data_dir))


def users_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold users per city from deduplicated silver users; replaces ``gold.dim_users_summary``."""
    now = runtime.run_time()
    return publish(spark, data_dir, GOLD_USERS,
                   lambda wh: users.users_summary(users.stg_users(_bronze(spark, data_dir), now), now), replace=True)


def users_summary_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detailed gold users per city over every load; replaces ``gold.dim_users_summary``."""
    now = runtime.run_time()
    return publish(
        spark, data_dir, GOLD_USERS,
        lambda wh: users.users_summary_detailed(users.stg_users_detailed(_bronze(spark, data_dir), now), now),
        replace=True,
    )


def users_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per city with an approximate distinct count of companies."""
    now = runtime.run_time()
    return users.users_summary_approx(users.stg_users(_bronze(spark, data_dir), now), now)


def check_user_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users gate over the non-deduplicated silver copy."""
    return quality.check_user_integrity(users.stg_users_all(_bronze(spark, data_dir), runtime.run_time()))


def check_unique_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness test on the detailed silver users model."""
    return quality.check_unique_user_ids(users.stg_users_detailed(_bronze(spark, data_dir), runtime.run_time()))


def check_not_null_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null tests on the detailed silver users model."""
    return quality.check_not_null_users(users.stg_users_detailed(_bronze(spark, data_dir), runtime.run_time()))


# ------------------------------------------------------------------ result SQL
# DuckDB SQL over ``raw_users``, used to test the queries above.  ``lower_full``
# is full Unicode lower-casing (registered by the tests).
_STRIP = "trim({}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

_LATEST_USERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, name DESC NULLS LAST,
         email DESC NULLS LAST, city DESC NULLS LAST, company_name DESC NULLS LAST) AS rn
  FROM raw_users WHERE id IS NOT NULL) WHERE rn = 1
"""


def _silver_users_sql(source: str) -> str:
    return f"""
SELECT CAST(id AS INTEGER) AS user_id, {_STRIP.format('name')} AS full_name,
       lower_full({_STRIP.format('email')}) AS email_address, {_STRIP.format('city')} AS city,
       {_STRIP.format('company_name')} AS company_name
FROM ({source})
"""


STG_USERS_SQL = _silver_users_sql(_LATEST_USERS_SQL)
STG_USERS_ALL_SQL = _silver_users_sql("SELECT * FROM raw_users WHERE id IS NOT NULL")
STG_USERS_DETAILED_SQL = f"""
SELECT CAST(id AS INTEGER) AS user_id, {_STRIP.format('name')} AS full_name,
       lower_full({_STRIP.format('username')}) AS username,
       lower_full({_STRIP.format('email')}) AS email_address, {_STRIP.format('city')} AS city,
       {_STRIP.format('company_name')} AS company_name, CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM raw_users WHERE id IS NOT NULL
"""

USERS_HISTORY_SQL = f"""
WITH per_load AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, ingested_at ORDER BY name DESC NULLS LAST, email DESC NULLS LAST,
           city DESC NULLS LAST, company_name DESC NULLS LAST) AS rn
    FROM raw_users WHERE id IS NOT NULL) WHERE rn = 1),
cleaned AS (
  SELECT CAST(id AS INTEGER) AS user_id, {_STRIP.format('name')} AS full_name,
         lower_full({_STRIP.format('email')}) AS email_address, {_STRIP.format('city')} AS city,
         {_STRIP.format('company_name')} AS company_name, ingested_at FROM per_load),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ingested_at)
          - row_number() OVER (PARTITION BY user_id, full_name, email_address, city, company_name ORDER BY ingested_at)
          AS island
  FROM cleaned),
versions AS (
  SELECT user_id, full_name, email_address, city, company_name, CAST(min(ingested_at) AS TIMESTAMP) AS valid_from
  FROM numbered GROUP BY user_id, full_name, email_address, city, company_name, island)
SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
"""

USERS_SUMMARY_SQL = f"""
SELECT city, count(user_id) AS total_users, count(DISTINCT company_name) AS unique_companies
FROM ({STG_USERS_SQL}) GROUP BY city
"""

USERS_SUMMARY_DETAILED_SQL = f"""
SELECT city, count(user_id) AS total_users, count(DISTINCT company_name) AS unique_companies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({STG_USERS_DETAILED_SQL}) GROUP BY city
"""

# Trimming and case mapping keep NULL-ness, so the checks are stated on raw columns.
CHECK_USER_INTEGRITY_SQL = """
SELECT count(*) - count(DISTINCT id) AS dup_ids, count(*) - count(email) AS null_emails,
       count(*) - count(DISTINCT id) = 0 AND count(*) - count(email) = 0 AS passed
FROM raw_users WHERE id IS NOT NULL
"""

CHECK_UNIQUE_USER_IDS_SQL = """
SELECT CAST(id AS INTEGER) AS user_id, count(*) AS occurrences
FROM raw_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHECK_NOT_NULL_USERS_SQL = """
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE CAST(id AS INTEGER) IS NULL) AS failures,
       count(*) FILTER (WHERE CAST(id AS INTEGER) IS NULL) = 0 AS passed
FROM raw_users WHERE id IS NOT NULL
UNION ALL
SELECT 'email_address', count(*) FILTER (WHERE email IS NULL), count(*) FILTER (WHERE email IS NULL) = 0
FROM raw_users WHERE id IS NOT NULL
"""
