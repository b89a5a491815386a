"""Continuous access audit: label requests against the rules as the log arrives.

Source: a landing folder of Parquet files in the ``access_requests`` layout;
the rule table is fixed.  Labelling is a stateless per-row expression (the
rules compiled as in :mod:`strata.plans.access`), so late requests, with a
``requested_at`` before rows already seen, are labelled like any other and
none is dropped.  Spark's file sink commits each micro-batch once, so a
restart labels every request exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import runtime, schemas
from strata.plans import access
from strata.warehouse.files import path_exists

AUDIT_SCHEMA = "request_id bigint, decision string, level string, rule_id bigint"


def run_access_audit(spark: SparkSession, landing: str, rules: DataFrame, root: str, max_files: int | None = None) -> None:
    """Label every landed request available now into ``<root>/audit/access_decisions``."""
    runtime.prepare(spark)
    compiled = access.load_rules(rules)
    limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    stream = spark.readStream.schema(schemas.ACCESS_REQUESTS).options(**limit).parquet(landing)
    path = f"{root}/audit/access_decisions"
    if compiled is None:
        # More rules than expressions can hold are joined, which works on a batch; a repeated batch replaces its folder.
        writer = stream.writeStream.foreachBatch(lambda batch, number: access.audit_access(batch, rules).write.mode(
            "overwrite").parquet(f"{path}/batch={number}"))
    else:
        writer = access.audit_access(stream, rules, compiled=compiled).writeStream.format("parquet").option("path", path)
    q = (
        writer
        .option("checkpointLocation", f"{root}/_checkpoints/access_audit")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/audit/access_decisions"
    if not path_exists(spark, path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.parquet(path).drop("batch")
