"""User jobs that write: payload ingestion, the users runs and the detailed models.

The runnable forms open a fresh warehouse whose ``bronze.raw_users`` sits on the
given ``raw_users`` table as read-only base; appended loads go to the
warehouse's own folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import runtime
from strata.functions import iso_text
from strata.jobs.publish import open_warehouse
from strata.plans import quality, users
from strata.sources import json_users, tables
from strata.warehouse.store import Warehouse

BRONZE_USERS = "bronze.raw_users"
SILVER_USERS = "silver.stg_users"
GOLD_USERS = "gold.dim_users_summary"


def load_payloads(wh: Warehouse, payloads: DataFrame, now: _dt.datetime) -> DataFrame:
    """Append every 200 response's users to bronze users under the run's ISO stamp.

    Responses with another status are written to ``bronze/rejected_user_payloads``
    and not loaded.  Returns the loaded rows with their payload id and position.
    """
    rows = json_users.ingest_json_users(payloads, now)
    wh.append(BRONZE_USERS, rows.select(*json_users.BRONZE_USER_COLUMNS))
    json_users.rejected_payloads(payloads).write.mode("overwrite").parquet(
        f"{wh.root}/bronze/rejected_user_payloads")
    return rows


def ingest_json_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every 200 response of ``user_payloads`` into bronze users with one load stamp."""
    wh = open_warehouse(spark, data_dir, "ingest-users")
    return load_payloads(wh, tables.user_payloads(spark, data_dir), runtime.run_time())


def load_stamp(wh: Warehouse, now: _dt.datetime) -> str:
    """ISO load stamp for a new users load: the run time, or just after the newest existing stamp."""
    text = iso_text(now)
    newest = wh.read(BRONZE_USERS).agg(F.max("ingested_at")).collect()[0][0]
    if newest is not None and newest >= text:
        bumped = _dt.datetime.fromisoformat(newest) + _dt.timedelta(microseconds=1)
        text = bumped.strftime("%Y-%m-%dT%H:%M:%S.%f")
    return text


def append_payload_users(wh: Warehouse, payloads: DataFrame, now: _dt.datetime) -> str:
    """Append the flattened 200 responses to bronze users under one new load stamp."""
    stamp = load_stamp(wh, now)
    rows = json_users.flatten_payloads(payloads, stamp)
    wh.append(BRONZE_USERS, rows.select(*json_users.BRONZE_USER_COLUMNS))
    return stamp


def run_users_elt(wh: Warehouse, payloads: DataFrame, now: _dt.datetime, dedup: bool = True) -> dict:
    """Append landed users, stage silver users, gate them, then publish the city summary.

    Raises ``QualityGateError`` after silver is written when ``dup_ids`` or
    ``null_emails`` is above 0; gold then keeps its previous rows.
    """
    append_payload_users(wh, payloads, now)
    stage = users.stg_users if dedup else users.stg_users_all
    wh.replace(SILVER_USERS, stage(wh.read(BRONZE_USERS), now))
    silver = wh.read(SILVER_USERS)
    gate = quality.enforce_user_integrity(quality.check_user_integrity(silver))
    wh.replace(GOLD_USERS, users.users_summary(silver, now))
    return gate


def users_elt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users run with deduplicated silver; returns the published gold rows.

    Raises ``QualityGateError`` when the gate fails.
    """
    wh = open_warehouse(spark, data_dir, "users-elt")
    run_users_elt(wh, tables.user_payloads(spark, data_dir), runtime.run_time(), dedup=True)
    return wh.read(GOLD_USERS)


def users_elt_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users run without deduplication; returns its gate report over silver."""
    wh = open_warehouse(spark, data_dir, "users-elt-all")
    try:
        run_users_elt(wh, tables.user_payloads(spark, data_dir), runtime.run_time(), dedup=False)
    except quality.QualityGateError:
        pass
    return quality.check_user_integrity(wh.read(SILVER_USERS))


def run_users_models(wh: Warehouse, now: _dt.datetime) -> dict:
    """Build the detailed silver and gold user models, then run the declared tests.

    Failed tests are reported (returned, and written to ``quality/users_model_tests``
    under the warehouse) but never hold gold back.
    """
    wh.replace(SILVER_USERS, users.stg_users_detailed(wh.read(BRONZE_USERS), now))
    silver = wh.read(SILVER_USERS)
    wh.replace(GOLD_USERS, users.users_summary_detailed(silver, now))
    duplicated = quality.check_unique_user_ids(silver).count()
    not_null = {r["column_name"]: r["failures"] for r in quality.check_not_null_users(silver).collect()}
    report = {"unique_user_id": duplicated, **{f"not_null_{k}": v for k, v in not_null.items()}}
    wh.spark.createDataFrame(
        [(name, int(n), n == 0) for name, n in report.items()], "test string, failures bigint, passed boolean"
    ).coalesce(1).write.mode("overwrite").parquet(f"{wh.root}/quality/users_model_tests")
    return report


def users_models_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detailed users models over bronze users; returns the gold rows."""
    wh = open_warehouse(spark, data_dir, "users-models")
    run_users_models(wh, runtime.run_time())
    return wh.read(GOLD_USERS)


def rejected_user_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses the users load sets aside (status other than 200)."""
    runtime.prepare(spark)
    return json_users.rejected_payloads(tables.user_payloads(spark, data_dir))


# ------------------------------------------------------------------ result SQL
# DuckDB SQL over ``user_payloads``, used to test the listing above.
REJECTED_USER_PAYLOADS_SQL = """
SELECT payload_id, fetched_at, source_url, status_code FROM user_payloads
WHERE NOT coalesce(status_code = 200, false)
"""
