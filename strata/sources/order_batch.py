"""Read a landed batch of order records (JSON lines) with a fixed schema.

Every record is kept, repeats included; text is untouched, ``amount`` is a
double and ``order_timestamp`` is ISO-8601 text with a zone offset, read as the
same instant.  Malformed lines fail the read (FAILFAST) instead of being
dropped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas

# Landed layout: the order fields, with the timestamp as zoned ISO text.
LANDED_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "order_timestamp" else f.dataType, True)
    for f in schemas.ORDER_BATCH.fields
])


def read_order_batch(spark: SparkSession, path: str) -> DataFrame:
    """The batch's order records, typed as bronze order fields."""
    raw = spark.read.schema(LANDED_SCHEMA).option("mode", "FAILFAST").json(path)
    return raw.withColumn("order_timestamp", F.col("order_timestamp").cast("timestamp"))


def stamp_batch(batch: DataFrame, now: _dt.datetime) -> DataFrame:
    """The batch with one load stamp for every record."""
    return batch.withColumn("ingested_at", F.lit(now).cast("timestamp")).select(
        *schemas.BRONZE_ORDERS.fieldNames()
    )
