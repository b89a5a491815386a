"""Latest row per key at every snapshot, without replaying each snapshot.

Each row of a history table is alive on an interval of commit sequence numbers
``[born, died)``.  The question "which row does the latest-per-key rule keep for
key k as of snapshot S" is a *maximum over the rows alive at S*, and the answer
only changes at the commits where some row of k is born or dies.

Rows of a key are grouped by the commit that deletes them (NULL: never).  Inside
one such group every row lives until the same commit, so the best row alive at
S is a running maximum over the commits of birth.  The kept row at a change
point ``e`` is then the best of those running maxima over the groups that are
still alive at ``e``:

1. per ``(key, death, birth)`` the best ordering key (hash aggregation, so a hot
   key is combined on the map side), then a running max per ``(key, death)``;
2. every change point of a key probes each of the key's death groups that
   outlive it and reads that group's running max as of the change point;
3. a window over each key's change points keeps only real changes.

Every window partition holds a few rows per commit of the bounded commit log
(births, deaths and probes of one key and death group), and a key's probes are
at most its change points times its death groups, both bounded by the commit
log; so no group grows with the data, and nothing scales with ``rows x snapshots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ordering keys pack (ingested_at, row_id) into one number so a plain numeric max
# (hash aggregation) finds the latest row.  The compact form is a bigint built
# from the dense rank of the timestamp and the row id; it is used when a checked
# bound shows both fit in 63 bits.  Otherwise a decimal(38,0) holds
# (micros + 1) * 10**20 + row_id, for row ids below 10**20.
_ROW_SPACE = 10**20
_KEY_TYPE = "decimal(38,0)"
# Most distinct timestamps ranked for the compact key (the rank table is broadcast).
MAX_RANKED_STAMPS = 1 << 22


class OrderingKey:
    """A packed (timestamp, row id) ordering: greater key = later row."""

    def __init__(self, id_bits: int | None):
        self.id_bits = id_bits

    @property
    def compact(self) -> bool:
        return self.id_bits is not None

    def row_id(self, key_col: str):
        """The row id packed into a key column."""
        if self.compact:
            return F.col(key_col).bitwiseAND(F.lit((1 << self.id_bits) - 1))
        return F.pmod(F.col(key_col), F.lit(str(_ROW_SPACE)).cast(_KEY_TYPE)).cast("bigint")


def add_ordering_key(df: DataFrame, out: str = "_key", ts_col: str = "ingested_at",
                     id_col: str = "row_id") -> tuple[DataFrame, OrderingKey]:
    """Add ``out``, a numeric key ordering rows by ``ts_col`` then ``id_col`` (NULL time lowest)."""
    stamps = df.select(ts_col).distinct()
    n = stamps.limit(MAX_RANKED_STAMPS + 1).count()
    lo, hi = df.agg(F.min(id_col), F.max(id_col)).collect()[0]
    rank_bits = max(1, int(n + 1).bit_length())
    id_bits = max(1, int(hi or 0).bit_length())
    if n <= MAX_RANKED_STAMPS and (lo is None or lo >= 0) and rank_bits + id_bits <= 63:
        ranks = stamps.filter(F.col(ts_col).isNotNull()).select(
            ts_col, F.dense_rank().over(Window.orderBy(ts_col)).cast("bigint").alias("_rank")
        )
        keyed = df.join(F.broadcast(ranks), ts_col, "left")
        key = F.shiftleft(F.coalesce(F.col("_rank"), F.lit(0).cast("bigint")), id_bits).bitwiseOR(F.col(id_col))
        return keyed.withColumn(out, key).drop("_rank"), OrderingKey(id_bits)
    micros = F.coalesce(F.unix_micros(F.col(ts_col)) + 1, F.lit(0)).cast(_KEY_TYPE)
    key = micros * F.lit(str(_ROW_SPACE)).cast(_KEY_TYPE) + F.col(id_col).cast(_KEY_TYPE)
    return df.withColumn(out, key), OrderingKey(None)


def kept_changes(rows: DataFrame, key: str, born: str, died: str, order: str, max_seq: int) -> DataFrame:
    """Change points of the kept row per ``key`` along the commit sequence.

    ``rows`` holds ``key``, ``born`` (sequence of the writing commit), ``died``
    (sequence of the removing commit, NULL if never) and ``order`` (a numeric
    ordering key, greatest wins).  Returns ``key, _at, _new, _old``: from
    sequence ``_at`` on, the kept ordering key is ``_new`` (NULL when the key has
    no live row) where it was ``_old`` before.  NULL keys form one group.

    The key is carried as ``struct(key)``, which is never NULL and compares NULL
    fields as equal, so NULL keys join like plain keys.  The first aggregation is
    combined map-side (a hot key is pre-aggregated) and checkpointed; every later
    step shuffles only that per-key data, which the commit log bounds.
    """
    end = max_seq + 1
    kk = "_kk"
    live = rows.select(
        F.struct(F.col(key)).alias(kk),
        F.col(born).cast("bigint").alias("_b"),
        F.coalesce(F.col(died).cast("bigint"), F.lit(end)).alias("_g"),
        F.col(order).alias("_o"),
    ).filter(F.col("_g") > F.col("_b"))
    # Aggregated once and checkpointed: the four uses below read it instead of re-aggregating.
    births = live.groupBy(kk, "_g", "_b").agg(F.max("_o").alias("_best")).checkpoint(eager=True)
    best_type = births.schema["_best"].dataType
    groups = births.select(kk, F.col("_g").alias("_gg")).distinct()
    events = (
        births.select(kk, F.explode(F.array(F.col("_b"), F.col("_g"))).alias("_at"))
        .filter(F.col("_at") < end)
        .distinct()
    )
    probes = events.join(groups, kk, "inner").filter(F.col("_gg") > F.col("_at"))
    timeline = births.select(kk, "_g", F.col("_b").alias("_t"), "_best", F.lit(0).alias("_probe")).unionByName(
        probes.select(kk, F.col("_gg").alias("_g"), F.col("_at").alias("_t"),
                      F.lit(None).cast(best_type).alias("_best"), F.lit(1).alias("_probe"))
    )
    upto = Window.partitionBy(kk, "_g").orderBy("_t", "_probe").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    read = timeline.select(kk, "_t", "_probe", F.max("_best").over(upto).alias("_pm")).filter(F.col("_probe") == 1)
    # Every change point appears once more with no group, so points where no row is alive read NULL.
    empty = events.select(kk, F.col("_at").alias("_t"), F.lit(None).cast(best_type).alias("_pm"))
    kept = read.select(kk, "_t", "_pm").unionByName(empty).groupBy(kk, F.col("_t").alias("_at")).agg(
        F.max("_pm").alias("_new")
    )
    w = Window.partitionBy(kk).orderBy("_at")
    return (
        kept.withColumn("_old", F.lag("_new").over(w))
        .filter(~F.col("_new").eqNullSafe(F.col("_old")))
        .select(F.col(f"{kk}.{key}").alias(key), "_at", "_new", "_old")
    )
