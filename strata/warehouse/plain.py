"""Tables without history: a reader sees the rows of the last complete write.

A table's folder holds numbered versions:

    <table>/000002/rows/                a full write; it replaces all versions before it
    <table>/000002/added/<set>/         rows added since
    <table>/000002/merged/<number>/     rows of changed keys since

Each of these is one Spark write and counts from the moment its ``_SUCCESS``
file is there.  So a stop at any step leaves the table as it was, and there is
nothing to repair.  Version 0 has no rows of its own: additions to it come on top
of the table's base, if it has one.

A merge only adds the rows of the keys that it changes.  A read takes the latest
row of each of these keys and all other keys from the files below, which stay as
they are.  After ``MOST_MERGES`` merges the table is written anew, so that reads
do not slow down for ever.  A table takes one writer at a time.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.dedup import latest_per_key
from strata.operators.sizing import broadcast_if_small
from strata.warehouse.files import complete_sets, names_in, path_exists

MOST_MERGES = 100
MERGE, REMOVED = "_merge", "_removed"


class PlainTable:
    """One table folder.  ``schema`` is that of the empty table; a full write may change it."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, base: str | None = None):
        self.spark, self.path, self.schema, self.base = spark, path, schema, base

    def _versions(self) -> list[int]:
        return [int(name) for name in names_in(self.spark, self.path) if name.isdigit()]

    def version(self) -> int:
        """The newest complete version, 0 when the table was never written in full."""
        newest_first = sorted(self._versions(), reverse=True)
        return next((v for v in newest_first if path_exists(self.spark, f"{self._folder(v)}/rows/_SUCCESS")), 0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:06d}"

    def rows_folder(self) -> str:
        """Where the last full write put its rows."""
        return f"{self._folder(self.version())}/rows"

    # --------------------------------------------------------------- reads
    def read(self) -> DataFrame:
        """The table's rows, including what was added and merged since the last full write."""
        version = self.version()
        folder = self._folder(version)
        if version:
            rows = self.spark.read.parquet(f"{folder}/rows")
        elif self.base is not None:
            stored = self.spark.read.parquet(self.base)
            rows = stored.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema))
        else:
            rows = self.spark.createDataFrame([], self.schema)
        added = complete_sets(self.spark, f"{folder}/added")
        if added:
            rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(*added))
        merged = complete_sets(self.spark, f"{folder}/merged")
        return self._with_merges(rows, merged) if merged else rows

    def _with_merges(self, rows: DataFrame, merged: list[str]) -> DataFrame:
        key = self.spark.read.parquet(merged[0]).columns[0]
        fields = T.StructType([rows.schema[key], *(f for f in rows.schema if f.name != key),
                               T.StructField(MERGE, T.IntegerType()), T.StructField(REMOVED, T.BooleanType())])
        changes = latest_per_key(self.spark.read.schema(fields).parquet(*merged), [key], [F.desc(MERGE)])
        keys = broadcast_if_small(changes.select(F.col(key).alias("_key")))
        kept = rows.join(keys, rows[key].eqNullSafe(keys["_key"]), "left_anti")
        return kept.unionByName(changes.where(~F.col(REMOVED)).select(*rows.columns))

    # -------------------------------------------------------------- writes
    def write(self, writer: DataFrameWriter) -> None:
        """Make what ``writer`` holds the table's rows."""
        writer.parquet(f"{self._folder(max(self._versions(), default=0) + 1)}/rows")

    def add(self, df: DataFrame, name: str | None = None) -> None:
        """Add rows.  Adding under the same ``name`` again replaces them, which makes a retry safe."""
        folder = f"{self._folder(self.version())}/added"
        df.write.mode("overwrite").parquet(f"{folder}/{name or secrets.token_hex(8)}")

    def merge(self, key: str, changed: DataFrame, removed: DataFrame | None = None) -> None:
        """Replace the rows of the keys in ``changed``, insert its new keys and drop the keys in ``removed``.

        ``changed`` holds one complete row per key; null is a key like any other.
        """
        folder = f"{self._folder(self.version())}/merged"
        number = max((int(n) for n in names_in(self.spark, folder)), default=0) + 1
        rows = changed.select(key, *(c for c in changed.columns if c != key), F.lit(number).alias(MERGE), F.lit(False).alias(REMOVED))
        if removed is not None:
            gone = removed.select(key, F.lit(number).alias(MERGE), F.lit(True).alias(REMOVED))
            rows = rows.unionByName(gone, allowMissingColumns=True)
        rows.write.parquet(f"{folder}/{number:06d}")
        if number >= MOST_MERGES:
            self.write(self.read().write)
