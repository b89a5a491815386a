"""Silver and gold user models.

* ``stg_users``: the latest loaded row of each user id (deduplicated).
* ``stg_users_all``: every loaded row with an id, cleaned the same way.
* ``stg_users_detailed``: ``stg_users_all`` plus username and the typed load time.
* ``users_history``: every version of a user that the loads show, and when it held.
* ``users_summary`` / ``users_summary_detailed``: per city user rows and distinct
  companies (plus first and last load time for the detailed model).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import lower_stripped, parse_iso_ntz, stamp, strip_ws
from strata.operators.dedup import latest_per_key

# Relative standard deviation of the approximate distinct count of companies.
APPROX_COMPANIES_RSD = 0.01


def _with_id(bronze: DataFrame) -> DataFrame:
    return bronze.filter(F.col("id").isNotNull())


# Of several rows of a user in one load, the one with the greatest texts counts.
_PREFERRED = ("name", "email", "city", "company_name")


def latest_users(bronze: DataFrame) -> DataFrame:
    """The kept row per user id: greatest load text, then greatest name, email, city, company."""
    return latest_per_key(_with_id(bronze), ["id"], [F.col(c).desc_nulls_last() for c in ("ingested_at", *_PREFERRED)])


def _silver(rows: DataFrame, now: _dt.datetime) -> DataFrame:
    return rows.select(
        F.col("id").cast("int").alias("user_id"),
        strip_ws("name").alias("full_name"),
        lower_stripped("email").alias("email_address"),
        strip_ws("city").alias("city"),
        strip_ws("company_name").alias("company_name"),
        stamp(now).alias("transformed_at"),
    )


def stg_users(bronze: DataFrame, now: _dt.datetime) -> DataFrame:
    """Deduplicated silver users."""
    return _silver(latest_users(bronze), now)


def stg_users_all(bronze: DataFrame, now: _dt.datetime) -> DataFrame:
    """Silver users without deduplication: a user loaded n times gives n rows."""
    return _silver(_with_id(bronze), now)


def stg_users_detailed(bronze: DataFrame, now: _dt.datetime) -> DataFrame:
    """Detailed silver users model: every row with an id, username and typed load time."""
    return _with_id(bronze).select(
        F.col("id").cast("int").alias("user_id"),
        strip_ws("name").alias("full_name"),
        lower_stripped("username").alias("username"),
        lower_stripped("email").alias("email_address"),
        strip_ws("city").alias("city"),
        strip_ws("company_name").alias("company_name"),
        parse_iso_ntz(F.col("ingested_at")).alias("ingested_at"),
        stamp(now).alias("transformed_at"),
    )


def users_history(bronze: DataFrame) -> DataFrame:
    """The user dimension with history: one row per user and version of the four texts.

    Each load is compared with the user's load before it; equal loads are one
    version, and texts that return after a change start a new one.  A version
    holds from its first load to the first load of the next; a load without the
    user changes nothing.  The current versions are the rows of ``stg_users``.
    """
    texts = ["full_name", "email_address", "city", "company_name"]
    preferred = [F.col(c).desc_nulls_last() for c in _PREFERRED]
    per_load = latest_per_key(_with_id(bronze), ["id", "ingested_at"], preferred).select(
        F.col("id").cast("int").alias("user_id"),
        strip_ws("name").alias("full_name"),
        lower_stripped("email").alias("email_address"),
        strip_ws("city").alias("city"),
        strip_ws("company_name").alias("company_name"),
        "ingested_at",
    )
    loads = Window.partitionBy("user_id").orderBy("ingested_at")
    version = F.struct(*texts)
    starts = per_load.withColumn("_before", F.lag(version).over(loads)).where(
        F.col("_before").isNull() | ~version.eqNullSafe(F.col("_before")))
    from_load = parse_iso_ntz(F.col("ingested_at"))
    return starts.select(
        "user_id", *texts, from_load.alias("valid_from"), F.lead(from_load).over(loads).alias("valid_to")
    ).withColumn("is_current", F.col("valid_to").isNull())


def users_summary(silver: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per city: rows with a user id (not distinct) and distinct companies."""
    return (
        silver.groupBy("city")
        .agg(
            F.count("user_id").alias("total_users"),
            F.count_distinct("company_name").alias("unique_companies"),
        )
        .withColumn("calculated_at", stamp(now))
    )


def users_summary_detailed(silver: DataFrame, now: _dt.datetime) -> DataFrame:
    """Per city over every load: user rows, distinct companies, first and last load."""
    return (
        silver.groupBy("city")
        .agg(
            F.count("user_id").alias("total_users"),
            F.count_distinct("company_name").alias("unique_companies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .withColumn("calculated_at", stamp(now))
    )


def users_summary_approx(silver: DataFrame, now: _dt.datetime, rsd: float = APPROX_COMPANIES_RSD) -> DataFrame:
    """``users_summary`` with a HyperLogLog++ estimate of distinct companies.

    The estimate needs one hash aggregation with fixed-size sketches, instead of
    the two shuffles of an exact distinct count, so it suits very large tables.
    """
    return (
        silver.groupBy("city")
        .agg(
            F.count("user_id").alias("total_users"),
            F.approx_count_distinct("company_name", rsd).alias("unique_companies"),
        )
        .withColumn("calculated_at", stamp(now))
    )
