"""Flatten landed users API responses into bronze user rows.

Each landed response is one row (``payload_id``, ``status_code``, ``body``).  A
200 body is a JSON array of user objects; it is parsed with an explicit schema
inside the JVM (``from_json`` in FAILFAST mode, so a malformed 200 body fails
the job) and exploded with its array position.  Responses with any other status
are set aside as rejected, not parsed.

Defaults follow the users load: a missing or null ``id`` becomes 0 (numeric
text is accepted), and a missing or null text field, nested object or nested
field becomes ''.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import iso_text

# Only the fields the bronze table keeps are declared; other keys are ignored.
# ``id`` is read as text so both numbers and numeric strings are accepted.
USER_OBJECT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StructType([T.StructField("city", T.StringType())])),
    T.StructField("company", T.StructType([T.StructField("name", T.StringType())])),
])
PAYLOAD_SCHEMA = T.ArrayType(USER_OBJECT)
WRAPPED = T.StructType([T.StructField("bodies", T.ArrayType(PAYLOAD_SCHEMA))])

BRONZE_USER_COLUMNS = ("id", "name", "username", "email", "city", "company_name", "ingested_at")


def _text(c):
    return F.coalesce(c, F.lit(""))


def accepted(payloads: DataFrame) -> DataFrame:
    return payloads.filter(F.col("status_code") == 200)


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that are not loaded (status other than 200), listed with their status."""
    return payloads.filter(~F.coalesce(F.col("status_code") == 200, F.lit(False))).select(
        "payload_id", "fetched_at", "source_url", "status_code"
    )


def flatten_payloads(payloads: DataFrame, ingested_at) -> DataFrame:
    """One row per user object of every 200 response, with defaults and one load stamp.

    ``ingested_at`` is either ISO text applied to every row, or a column (for
    example the micro-batch time in a stream).
    """
    stamp = F.lit(ingested_at) if isinstance(ingested_at, str) else ingested_at
    wrong = F.raise_error(F.concat(F.lit("the body is not a JSON array, payload "), F.col("payload_id").cast("string")))
    bracketed = F.coalesce(F.col("body").rlike(r"^\s*\[") & F.col("body").rlike(r"\]\s*\z"), F.lit(False))
    body = F.when(bracketed, F.col("body")).otherwise(wrong.cast("string"))
    # The JSON reader ignores what follows a value, so the body is read as the only item of an enclosing one.
    wrapped = F.from_json(F.concat(F.lit('{"bodies":['), body, F.lit("]}")), WRAPPED, {"mode": "FAILFAST"})
    bodies = accepted(payloads).select("payload_id", wrapped["bodies"].alias("bodies"))
    users = F.when(F.size("bodies") == 1, F.get("bodies", F.lit(0))).otherwise(wrong.cast(PAYLOAD_SCHEMA))
    parsed = bodies.select("payload_id", F.posexplode(users).alias("item_index", "u"))
    return parsed.select(
        "payload_id",
        F.col("item_index").cast("int"),
        F.coalesce(F.regexp_replace("u.id", r"\.0+\s*$", "").cast("bigint"), F.lit(0).cast("bigint")).alias("id"),
        _text(F.col("u.name")).alias("name"),
        _text(F.col("u.username")).alias("username"),
        _text(F.col("u.email")).alias("email"),
        _text(F.col("u.address.city")).alias("city"),
        _text(F.col("u.company.name")).alias("company_name"),
        stamp.alias("ingested_at"),
    )


def ingest_json_users(payloads: DataFrame, now: _dt.datetime) -> DataFrame:
    """Flatten every 200 response with the run time as ISO text."""
    return flatten_payloads(payloads, iso_text(now))
