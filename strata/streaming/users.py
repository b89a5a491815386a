"""Continuous users ingestion: flatten API responses as they land.

Source: a landing folder of Parquet files in the ``user_payloads`` layout.  Each
micro-batch is flattened with the batch's own time as the ISO load stamp
(``current_timestamp()`` is fixed per micro-batch) and appended by Spark's file
sink, whose commit log makes every payload load exactly once across restarts.
Responses other than 200 go to a second sink as the rejected listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import runtime, schemas
from strata.functions import iso_column
from strata.sources import json_users
from strata.warehouse.files import path_exists

LOADED_SCHEMA = (
    "payload_id bigint, item_index int, id bigint, name string, username string, email string, "
    "city string, company_name string, ingested_at string"
)


def payload_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """New payloads, all waiting files at a time unless ``max_files`` is given."""
    limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return spark.readStream.schema(schemas.USER_PAYLOADS).options(**limit).parquet(landing)


def run_payload_ingest(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> None:
    """Load every landed payload available now into ``<root>/bronze/raw_users``; list rejects."""
    runtime.prepare(spark)
    stream = payload_stream(spark, landing, max_files)
    loaded = json_users.flatten_payloads(stream, iso_column(F.current_timestamp()))
    rejected = json_users.rejected_payloads(stream)
    queries = [
        loaded.writeStream.format("parquet")
        .option("path", f"{root}/bronze/raw_users")
        .option("checkpointLocation", f"{root}/_checkpoints/users_loaded")
        .trigger(availableNow=True)
        .start(),
        rejected.writeStream.format("parquet")
        .option("path", f"{root}/bronze/rejected_user_payloads")
        .option("checkpointLocation", f"{root}/_checkpoints/users_rejected")
        .trigger(availableNow=True)
        .start(),
    ]
    for q in queries:
        q.awaitTermination()


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The users rows the stream has committed (payload id, position and bronze columns)."""
    path = f"{root}/bronze/raw_users"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOADED_SCHEMA)
    return spark.read.parquet(path)
