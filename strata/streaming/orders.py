"""Continuous silver orders and financial KPIs from a stream of bronze order appends.

Source: a landing folder of Parquet files in the bronze row-log layout
(``row_id``, ``snapshot_id`` and the order columns), read with a fixed schema.
Only rows of committed ``bronze.orders`` snapshots are taken (a stream-static
semi join with the commit log); delete commits are not applied, since the
stream carries appends only.

Per order id the latest row (greatest ``ingested_at``, then ``row_id``) is kept
in Spark's checkpointed state store by a streaming aggregation, so arrival order
does not matter.  Each micro-batch then:

1. turns the updated kept rows into silver rows stamped with the batch time and
   keeps only those that differ from silver (unchanged rows keep their stamp);
2. records those changes, and the silver rows they replace, in a per-epoch
   write-ahead folder (reused as is when the epoch is replayed);
3. merges the changes into silver, which adds the changed rows alone;
4. optionally applies the changes as signed deltas to a small per-category KPI
   state, written as a new version tagged with the epoch, and publishes gold
   from it.  A replayed epoch that the state already holds only publishes gold again.

So a restart after a stop resumes from the checkpoint with no row lost and no
change applied twice.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import runtime, schemas
from strata.functions import round_money, stamp
from strata.operators.sizing import broadcast_if_small
from strata.plans import history, orders
from strata.warehouse.files import path_exists
from strata.warehouse.plain import PlainTable

_DEC = "decimal(38,6)"
BUSINESS = [c for c in orders.SILVER_COLUMNS if c != "transformed_at"]
PAYLOAD = ["customer_name", "category", "amount", "payment_method", "status", "order_timestamp"]
STATE_SUMS = ["n_orders", "n_delivered", "n_revenue_terms", "revenue", "n_delivered_amounts"]


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one continuous orders job, all under one root."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/orders_cleaned"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/sales_financial_kpis"

    @property
    def state(self) -> str:
        return f"{self.root}/gold/_kpi_state"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/orders"

    def wal(self, epoch: int) -> str:
        return f"{self.root}/_wal/epoch={epoch:012d}"


def committed_appends(spark: SparkSession, landing: str, commits: DataFrame,
                      max_files: int | None = None) -> DataFrame:
    """Stream of landed bronze order rows whose snapshot is a committed ``bronze.orders`` commit.

    All waiting files are read at a time unless ``max_files`` is given.
    """
    limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    stream = spark.readStream.schema(schemas.RAW_ORDERS).options(**limit).parquet(landing)
    committed = broadcast_if_small(history.table_commits(commits).select("snapshot_id"))
    return stream.join(committed, "snapshot_id", "left_semi")


def kept_per_order(appends: DataFrame) -> DataFrame:
    """Streaming aggregation: the latest row per order id (NULL ids form one group)."""
    best = F.max(F.struct("ingested_at", "row_id", *PAYLOAD)).alias("_kept")
    return appends.groupBy("order_id").agg(best)


def _silver_rows(kept: DataFrame, now: _dt.datetime) -> DataFrame:
    flat = kept.select("order_id", *[F.col(f"_kept.{c}").alias(c) for c in PAYLOAD])
    return orders.silver_projection(flat, stamp(now))


def _silver(spark: SparkSession, paths: StreamPaths) -> PlainTable:
    return PlainTable(spark, paths.silver, schemas.SILVER_ORDERS)


def _measures(rows: DataFrame, sign: int) -> DataFrame:
    delivered = F.coalesce(F.col("is_delivered"), F.lit(False))
    amount = F.col("amount").cast(_DEC)
    zero = F.lit(0).cast(_DEC)
    s = F.lit(sign)
    return rows.select(
        "category",
        (s * 1).cast("bigint").alias("n_orders"),
        (s * F.when(delivered, 1).otherwise(0)).cast("bigint").alias("n_delivered"),
        (s * F.when(delivered & amount.isNull(), 0).otherwise(1)).cast("bigint").alias("n_revenue_terms"),
        (F.when(delivered, F.coalesce(amount, zero)).otherwise(zero) * s).cast(_DEC).alias("revenue"),
        (s * F.when(delivered & amount.isNotNull(), 1).otherwise(0)).cast("bigint").alias("n_delivered_amounts"),
    )


def _latest_state(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame | None, int]:
    """The newest complete KPI state version and the epoch it holds (-1 when none)."""
    if not path_exists(spark, paths.state):
        return None, -1
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(paths.state)
    fs = root.getFileSystem(conf)
    epochs = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            epochs.append(int(name.split("=", 1)[1]))
    if not epochs:
        return None, -1
    newest = max(epochs)
    return spark.read.parquet(f"{paths.state}/epoch={newest:012d}"), newest


def _apply_kpis(spark: SparkSession, paths: StreamPaths, epoch: int, changed: DataFrame, replaced: DataFrame,
                now: _dt.datetime) -> None:
    state, held = _latest_state(spark, paths)
    if held >= epoch:
        # The earlier attempt may have stopped before gold was written.
        _publish_gold(spark, paths, state)
        return
    deltas = _measures(changed, 1).unionByName(_measures(replaced, -1))
    per_cat = deltas.groupBy("category").agg(*[F.sum(c).alias(c) for c in STATE_SUMS])
    # A category's KPIs changed when any of its sums moved in this batch.
    per_cat = per_cat.withColumn("_moved", F.greatest(*[F.col(c) != 0 for c in STATE_SUMS]))
    if state is None:
        merged = per_cat.withColumn("last_calculated_at", stamp(now)).drop("_moved")
    else:
        old = state.select("category", *[F.col(c).alias(f"_o_{c}") for c in STATE_SUMS], "last_calculated_at")
        j = old.join(per_cat, old["category"].eqNullSafe(per_cat["category"]), "full")
        touched = F.coalesce(per_cat["_moved"], F.lit(False))
        merged = j.select(
            F.coalesce(per_cat["category"], old["category"]).alias("category"),
            *[(F.coalesce(F.col(f"_o_{c}"), F.lit(0)) + F.coalesce(per_cat[c], F.lit(0))).alias(c)
              for c in STATE_SUMS],
            F.when(touched, stamp(now)).otherwise(F.col("last_calculated_at")).alias("last_calculated_at"),
        )
    merged = merged.withColumn("revenue", F.col("revenue").cast(_DEC))
    merged.write.mode("overwrite").parquet(f"{paths.state}/epoch={epoch:012d}")
    _publish_gold(spark, paths, spark.read.parquet(f"{paths.state}/epoch={epoch:012d}"))


def _publish_gold(spark: SparkSession, paths: StreamPaths, state: DataFrame) -> None:
    gold = state.filter(F.col("n_orders") > 0).select(
        "category",
        F.col("n_orders").cast("bigint").alias("total_orders"),
        F.col("n_delivered").cast("bigint").alias("successful_orders"),
        F.when(F.col("n_revenue_terms") > 0, round_money(F.col("revenue")).cast("double")).alias("total_revenue"),
        F.when(F.col("n_delivered_amounts") > 0,
               round_money(F.col("revenue") / F.col("n_delivered_amounts")).cast("double")).alias("avg_order_value"),
        "last_calculated_at",
    )
    gold.write.mode("overwrite").parquet(paths.gold)


def batch_writer(spark: SparkSession, paths: StreamPaths, with_kpis: bool):
    """The ``foreachBatch`` function applying one micro-batch of kept-row updates."""
    runtime.shared_dir(spark)

    def apply(updates: DataFrame, epoch: int) -> None:
        wal = paths.wal(epoch)
        if not path_exists(spark, f"{wal}/_ready"):
            now = _dt.datetime.now(_dt.timezone.utc)
            fresh = _silver_rows(updates, now).checkpoint(eager=True)
            silver = _silver(spark, paths).read()
            keys = broadcast_if_small(fresh.select(F.col("order_id").alias("_k")))
            old = silver.join(keys, silver["order_id"].eqNullSafe(keys["_k"]), "left_semi").checkpoint(eager=True)
            changed = fresh.join(old, [fresh[c].eqNullSafe(old[c]) for c in BUSINESS], "left_anti")
            changed.write.mode("overwrite").parquet(f"{wal}/changed")
            keys = spark.read.parquet(f"{wal}/changed").select(F.col("order_id").alias("_k"))
            replaced = old.join(keys, old["order_id"].eqNullSafe(keys["_k"]), "left_semi")
            replaced.write.mode("overwrite").parquet(f"{wal}/replaced")
            spark.createDataFrame([(epoch, now)], "epoch long, batch_time timestamp").write.mode(
                "overwrite").parquet(f"{wal}/_ready")
        changed = spark.read.parquet(f"{wal}/changed")
        replaced = spark.read.parquet(f"{wal}/replaced")
        now = spark.read.parquet(f"{wal}/_ready").collect()[0]["batch_time"]
        _silver(spark, paths).merge("order_id", changed.select(*orders.SILVER_COLUMNS))
        if with_kpis:
            _apply_kpis(spark, paths, epoch, changed, replaced, now)

    return apply


def run_orders_stream(spark: SparkSession, landing: str, commits: DataFrame, root: str, with_kpis: bool = True,
                      max_files: int | None = None):
    """Process every landed file available now and return the stopped query.

    Restarting with the same ``root`` resumes from the checkpoint.
    """
    runtime.prepare(spark)
    paths = StreamPaths(root)
    kept = kept_per_order(committed_appends(spark, landing, commits, max_files))
    query = (
        kept.writeStream.outputMode("update")
        .foreachBatch(batch_writer(spark, paths, with_kpis))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return _silver(spark, StreamPaths(root)).read()


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths(root)
    if not path_exists(spark, paths.gold):
        return spark.createDataFrame([], schemas.GOLD_SALES_KPIS)
    return spark.read.parquet(paths.gold)
