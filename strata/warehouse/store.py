"""The layered table store.

Tables live under ``<root>/<layer>/<table>`` as Parquet folders.  Two kinds:

* **Plain tables** (silver, gold, ``bronze.raw_users``): full refresh keeps the
  fixed schema and aligns columns by name; replace may change the schema;
  append adds rows; merge replaces the rows of some keys.  A plain table can sit
  on a read-only *base* location (for example an existing bronze table) that
  reads include until the table is refreshed or replaced.  See
  :mod:`strata.warehouse.plain`.
* **History tables** (``bronze.orders``, ``bronze.excel_orders``): a row log, a
  delete log and a commit log (see :mod:`strata.plans.history`).  Each write
  puts its files under a folder named for a fresh snapshot id and then appends
  one commit row; readers only see rows of committed snapshots, so a write that
  fails before its commit is invisible and a rerun is safe.  A history table
  can also sit on read-only base logs; new commits go to its own folders.  Reads
  pick the folders of the commits they need before they scan anything.
  ``bronze.excel_orders`` is only ever reloaded as a whole: each of its delete
  commits empties it, without a list of deleted rows.

Nothing here collects table data: only scalars (high-water marks, counts) and
the single commit row are handled on the driver.
"""

from __future__ import annotations

import datetime as _dt
import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.plans import history
from strata.warehouse.files import names_in, path_exists
from strata.warehouse.plain import PlainTable

LAYERS = ("bronze", "silver", "gold")
HISTORY_TABLES = (history.ORDERS_TABLE, history.EXCEL_TABLE)
COMMIT_SCHEMA = schemas.TABLE_SNAPSHOTS
DELETE_SCHEMA = schemas.ORDER_DELETES
# Row ids handed out per commit: the next free id after each append.
ROW_RANGE_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()), T.StructField("next_row_id", T.LongType()),
])


def row_log_schema(name: str) -> T.StructType:
    """Row-log layout of a history table: ``row_id, snapshot_id`` then the business columns."""
    fields = [T.StructField("row_id", T.LongType()), T.StructField("snapshot_id", T.LongType())]
    return T.StructType(fields + list(schemas.TABLES[name].fields))


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types; missing columns raise."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class HistoryBase:
    """Read-only logs a history table starts from."""

    rows: str
    deletes: str
    commits: str


class HistoryTable:
    """A bronze table with its row, delete and commit logs."""

    def __init__(self, spark: SparkSession, name: str, own_dir: str, base: HistoryBase | None = None):
        self.spark, self.name, self.own, self.base = spark, name, own_dir, base
        self.schema = row_log_schema(name)

    # ------------------------------------------------------------- storage
    def _own(self, part: str) -> str:
        return f"{self.own}/{part}"

    def ensure(self) -> None:
        """Create the three log folders, each holding an empty file with its schema."""
        for part, schema in (("rows", self.schema), ("deletes", DELETE_SCHEMA), ("commits", COMMIT_SCHEMA)):
            if not path_exists(self.spark, self._own(part)):
                self.spark.createDataFrame([], schema).write.mode("append").parquet(self._own(part) + "/init")

    def _read(self, part: str, schema: T.StructType, base_path: str | None, snapshots: list[int] | None = None) -> DataFrame:
        """A log: its base and its own folders, of these ``snapshots`` alone if given."""
        if snapshots is None:
            folders = [self._own(part)] if path_exists(self.spark, self._own(part)) else []
        else:
            wanted = {f"commit-{s}" for s in snapshots}
            folders = [f"{self._own(part)}/{name}" for name in names_in(self.spark, self._own(part)) if name in wanted]
        own = self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders) if folders else None
        if base_path is None:
            return self.spark.createDataFrame([], schema) if own is None else own
        base = self.spark.read.schema(schema).parquet(base_path)
        return base if own is None else base.unionByName(own)

    def rows(self, snapshots: list[int] | None = None) -> DataFrame:
        return self._read("rows", self.schema, self.base.rows if self.base else None, snapshots)

    def deletes(self, snapshots: list[int] | None = None) -> DataFrame:
        return self._read("deletes", DELETE_SCHEMA, self.base.deletes if self.base else None, snapshots)

    def commits(self) -> DataFrame:
        commits = self._read("commits", COMMIT_SCHEMA, self.base.commits if self.base else None)
        return commits.filter(F.col("table_name") == F.lit(self.name))

    # --------------------------------------------------------------- reads
    def current(self) -> DataFrame:
        if self.name not in history.RELOADED_TABLES:
            return history.current_rows(self.rows(), self.deletes(), self.commits(), self.name)
        latest = self.commits().orderBy(F.desc("sequence_number")).select("snapshot_id").first()
        return self.spark.createDataFrame([], self.schema) if latest is None else self.as_of(latest[0])

    def as_of(self, snapshot_id: int) -> DataFrame:
        """The rows as of a snapshot, read from the folders of the commits that can hold them."""
        commits = self.commits()
        if self.name in history.RELOADED_TABLES:
            snapshots = history.reload_snapshots(commits, snapshot_id, self.name)
            return history.rows_of(self.rows(snapshots), snapshots)
        seq = history.snapshot_sequence(commits, snapshot_id, self.name)
        snapshots = [r[0] for r in commits.where(F.col("sequence_number") <= seq).select("snapshot_id").collect()]
        return history.rows_as_of(self.rows(snapshots), self.deletes(snapshots), commits, snapshot_id, self.name)

    def latest(self) -> tuple[int, int | None]:
        return history.latest_snapshot(self.commits(), self.name)

    # -------------------------------------------------------------- writes
    def _next_commit(self) -> tuple[int, int | None, int]:
        top = (
            self.commits()
            .orderBy(F.col("sequence_number").desc())
            .select("snapshot_id", "sequence_number")
            .limit(1)
            .collect()
        )
        parent, seq = (None, 0) if not top else (int(top[0][0]), int(top[0][1]))
        return secrets.randbits(63), parent, seq + 1

    def _commit(self, *steps: tuple[int, str], parent: int | None, seq: int, now: _dt.datetime) -> list[dict]:
        """Append commits, given as snapshot ids and operations, which become visible together."""
        rows = []
        for snapshot_id, operation in steps:
            rows.append({"snapshot_id": snapshot_id, "table_name": self.name, "parent_id": parent,
                         "sequence_number": seq, "committed_at": now, "operation": operation})
            parent, seq = snapshot_id, seq + 1
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._own("commits") + f"/commit-{snapshot_id}")
        return rows

    def _next_row_id(self) -> int:
        """First free row id: from the row-range log, or (first time only) a scan of the row ids."""
        ranges = self._own("row_ranges")
        if path_exists(self.spark, ranges):
            got = self.spark.read.schema(ROW_RANGE_SCHEMA).option("recursiveFileLookup", "true").parquet(
                ranges).agg(F.max("next_row_id")).collect()[0][0]
            if got is not None:
                return int(got)
        high = self.rows().agg(F.max("row_id")).collect()[0][0]
        return 0 if high is None else int(high) + 1

    def append(self, df: DataFrame, now: _dt.datetime) -> dict:
        """Append ``df`` (business columns) as one new commit with fresh row ids.

        Row ids continue from the row-range log, so an append reads the ids of
        its own batch, not the whole table.
        """
        snapshot_id, parent, seq = self._next_commit()
        self._write_rows(df, snapshot_id)
        return self._commit((snapshot_id, "append"), parent=parent, seq=seq, now=now)[0]

    def _write_rows(self, df: DataFrame, snapshot_id: int) -> None:
        start = self._next_row_id()
        business = align(df, schemas.TABLES[self.name])
        staged = business.select(
            (F.lit(start) + F.monotonically_increasing_id()).alias("row_id"),
            F.lit(snapshot_id).cast("bigint").alias("snapshot_id"),
            *business.columns,
        )
        target = self._own("rows") + f"/commit-{snapshot_id}"
        staged.write.mode("overwrite").parquet(target)
        high = self.spark.read.schema(self.schema).parquet(target).agg(F.max("row_id")).collect()[0][0]
        following = start if high is None else int(high) + 1
        self.spark.createDataFrame([(snapshot_id, following)], ROW_RANGE_SCHEMA).coalesce(1).write.mode(
            "overwrite").parquet(self._own("row_ranges") + f"/commit-{snapshot_id}")

    def delete_where(self, predicate: Column, now: _dt.datetime) -> dict:
        """Delete current rows where ``predicate`` is TRUE (NULL keeps the row) as one commit."""
        if self.name in history.RELOADED_TABLES:
            raise ValueError(f"{self.name} is reloaded as a whole")
        snapshot_id, parent, seq = self._next_commit()
        doomed = self.current().filter(F.coalesce(predicate, F.lit(False))).select(
            "row_id", F.lit(snapshot_id).cast("bigint").alias("snapshot_id")
        )
        doomed.write.mode("overwrite").parquet(self._own("deletes") + f"/commit-{snapshot_id}")
        commit, = self._commit((snapshot_id, "delete"), parent=parent, seq=seq, now=now)
        written = self.spark.read.schema(DELETE_SCHEMA).parquet(self._own("deletes") + f"/commit-{snapshot_id}")
        commit["deleted_rows"] = written.count()
        return commit

    def reload(self, df: DataFrame, now: _dt.datetime) -> list[dict]:
        """Replace all rows: a delete commit that empties the table and an append commit.

        The new rows are written first and both commits appear together, so the
        table holds either the old rows or the new ones, whatever fails.
        """
        if self.name not in history.RELOADED_TABLES:
            raise ValueError(f"{self.name} is not reloaded as a whole")
        emptied, parent, seq = self._next_commit()
        filled = secrets.randbits(63)
        self._write_rows(df, filled)
        return self._commit((emptied, "delete"), (filled, "append"), parent=parent, seq=seq, now=now)


class Warehouse:
    """The bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str, history_bases: dict[str, HistoryBase] | None = None,
                 table_bases: dict[str, str] | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.history_bases = dict(history_bases or {})
        self.table_bases = dict(table_bases or {})

    def path(self, name: str) -> str:
        layer, table = name.split(".", 1)
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}"

    # --------------------------------------------------------------- DDL
    def ensure_tables(self) -> DataFrame:
        """Create every layer and table that is missing; return the listing.

        Reads and writes also work on tables that were never created: a missing
        table reads as empty with its fixed schema.
        """
        for name, schema in schemas.TABLES.items():
            if name in HISTORY_TABLES:
                self.history(name).ensure()
            elif not path_exists(self.spark, self.path(name)):
                self.plain(name).add(self.spark.createDataFrame([], schema))
        return self.list_tables()

    def list_layers(self) -> list[str]:
        return list(LAYERS)

    def list_tables(self) -> DataFrame:
        """One row per table: layer, table, kind, location and column list."""
        rows = []
        for name, schema in schemas.TABLES.items():
            layer, table = name.split(".", 1)
            rows.append((layer, table, "history" if name in HISTORY_TABLES else "plain", self.path(name),
                         ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)))
        return self.spark.createDataFrame(
            rows, "layer string, table_name string, kind string, location string, columns string"
        )

    # -------------------------------------------------------- history tables
    def history(self, name: str) -> HistoryTable:
        return HistoryTable(self.spark, name, self.path(name), self.history_bases.get(name))

    # ---------------------------------------------------------- plain tables
    def plain(self, name: str) -> PlainTable:
        return PlainTable(self.spark, self.path(name), schemas.TABLES[name], self.table_bases.get(name))

    def read(self, name: str) -> DataFrame:
        """Current rows of a table, without the row and snapshot ids of a history table."""
        if name in HISTORY_TABLES:
            return self.history(name).current().drop("row_id", "snapshot_id")
        return self.plain(name).read()

    def full_refresh(self, name: str, df: DataFrame) -> None:
        """Replace the rows of a plain table, keeping its fixed schema."""
        self.plain(name).write(align(df, schemas.TABLES[name]).write)

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop and recreate a plain table with ``df``'s schema."""
        self.plain(name).write(df.write)

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> None:
        """Add rows to a plain table, keeping duplicates.  A ``batch`` that is appended again replaces itself."""
        self.plain(name).add(align(df, schemas.TABLES[name]), batch)

    def merge(self, name: str, key: str, changed: DataFrame, removed: DataFrame | None = None) -> None:
        """Replace, insert and remove rows of a plain table by key; other keys keep their files."""
        self.plain(name).merge(key, align(changed, schemas.TABLES[name]), removed)

    def write_partitioned(self, name: str, df: DataFrame, cols: list[str]) -> None:
        """Full refresh of a plain table, one folder per distinct value of ``cols``.

        Rows are clustered by the partition columns first so each task writes
        few folders; a value with very many rows is split over several tasks.
        """
        aligned = align(df, schemas.TABLES[name])
        self.plain(name).write(aligned.hint("rebalance", *cols).write.partitionBy(*cols))

    def read_partitioned(self, name: str) -> DataFrame:
        """Read a partitioned plain table back, partition columns taken from the folders."""
        schema, folder = schemas.TABLES[name], self.plain(name).rows_folder()
        df = self.spark.read.option("basePath", folder).schema(schema).parquet(folder)
        return df.select(*schema.fieldNames())
