"""The table store: full writes, merges, reloads, and row ids of history appends.
Rows below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import history
from strata.warehouse import plain
from strata.warehouse.store import Warehouse

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SILVER = "silver.orders_cleaned"


def silver(spark, rows):
    """Silver orders with these ids and amounts."""
    empty = spark.createDataFrame([], schemas.SILVER_ORDERS)
    given = spark.createDataFrame(rows, "order_id string, amount double")
    return empty.unionByName(given, allowMissingColumns=True)


def amounts(df) -> dict:
    rows = df.collect()
    assert len(rows) == len({r["order_id"] for r in rows})
    return {r["order_id"]: r["amount"] for r in rows}


def stored_files(path: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs}


def test_merge_leaves_files_of_other_keys_alone(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path / "house"))
    house.full_refresh(SILVER, silver(spark, [(f"k{i}", float(i)) for i in range(200)] + [(None, -1.0)]).repartition(5))
    before = stored_files(house.path(SILVER))
    want = {f"k{i}": float(i) for i in range(200)} | {None: -1.0}
    for changed, removed in (
        ([(f"k{i}", -1.0) for i in range(0, 200, 3)] + [("new", 1.0)], ["k1"]),
        ([(None, 5.0), ("k1", 6.0), ("k3", 7.0)], ["new", "never there", "k6"]),
        ([], []),
    ):
        gone = spark.createDataFrame([(k,) for k in removed], "order_id string")
        house.merge(SILVER, "order_id", silver(spark, changed), gone)
        want = {k: v for k, v in (want | dict(changed)).items() if k not in removed}
        assert amounts(house.read(SILVER)) == want
    after = stored_files(house.path(SILVER))
    assert all(after[f] == t for f, t in before.items())


def test_many_merges_are_written_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(plain, "MOST_MERGES", 3)
    table = Warehouse(spark, str(tmp_path / "house")).plain(SILVER)
    for i in range(7):
        table.merge("order_id", silver(spark, [("same", float(i)), (f"k{i}", float(i))]))
    assert table.version() == 2
    assert amounts(table.read()) == {f"k{i}": float(i) for i in range(7)} | {"same": 6.0}


def test_a_write_counts_only_when_it_is_complete(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path / "house"))
    house.full_refresh(SILVER, silver(spark, [("a", 1.0), ("b", 2.0)]))
    steps = (
        lambda: house.full_refresh(SILVER, silver(spark, [("c", 3.0)])),
        lambda: house.replace(SILVER, silver(spark, [("d", 4.0)])),
        lambda: house.merge(SILVER, "order_id", silver(spark, [("d", 5.0), ("e", 5.0)])),
        lambda: house.append(SILVER, silver(spark, [("f", 6.0)])),
    )
    for write in steps:
        before, files = amounts(house.read(SILVER)), stored_files(house.path(SILVER))
        write()
        done = [f for f in stored_files(house.path(SILVER)) if f not in files and f.endswith("/_SUCCESS")]
        after = amounts(house.read(SILVER))
        assert len(done) == 1 and after != before
        os.rename(done[0], done[0] + ".missing")  # as if the job had stopped before its last step
        assert amounts(house.read(SILVER)) == before
        os.rename(done[0] + ".missing", done[0])
        assert amounts(house.read(SILVER)) == after


def test_a_named_batch_is_appended_once(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path / "house"))
    for amount in (1.0, 2.0):
        house.append(SILVER, silver(spark, [("a", amount)]), "batch-1")
    house.append(SILVER, silver(spark, [("b", 3.0)]), "batch-2")
    assert amounts(house.read(SILVER)) == {"a": 2.0, "b": 3.0}


def test_an_early_snapshot_reads_its_own_folders_only(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "house")).history(history.ORDERS_TABLE)
    row = lambda i: spark.createDataFrame([(f"O{i}", "n", "e", "C", float(i), "Card", "PLACED", T0, T0)], schemas.BRONZE_ORDERS)
    commits = [table.append(row(0), T0), table.append(row(1), T0), table.delete_where(F.col("order_id") == "O0", T0),
               table.append(row(2), T0)]
    ids = [str(c["snapshot_id"]) for c in commits]
    for upto, want in ((0, ["O0"]), (1, ["O0", "O1"]), (2, ["O1"]), (3, ["O1", "O2"])):
        rows = table.as_of(commits[upto]["snapshot_id"])
        assert sorted(r["order_id"] for r in rows.collect()) == want
        read = {i for i in ids if any(f"/rows/commit-{i}/" in f for f in rows.inputFiles())}
        assert read == {i for i, c in zip(ids[: upto + 1], commits) if c["operation"] == "append"}
        later = [i for i in ids[upto + 1 :] if any(f"/deletes/commit-{i}/" in f for f in rows.inputFiles())]
        assert not later


def test_a_reload_replaces_all_rows_at_once(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "house")).history(history.EXCEL_TABLE)
    sheet = lambda *names: spark.createDataFrame([(n, 2, n, "n", "C", 1.0, None, None, T0) for n in names], schemas.BRONZE_EXCEL_ORDERS)
    names = lambda df: sorted(r["file_name"] for r in df.collect())
    first = table.reload(sheet("a", "b"), T0)
    second = table.reload(sheet("b", "c", "c"), T0)
    assert names(table.current()) == ["b", "c", "c"]
    assert names(table.as_of(first[1]["snapshot_id"])) == ["a", "b"]
    assert names(table.as_of(second[0]["snapshot_id"])) == []
    assert not os.path.exists(f"{table.own}/deletes")
    with pytest.raises(history.UnknownSnapshotError):
        table.as_of(1)
    with pytest.raises(ValueError, match="as a whole"):
        table.delete_where(F.lit(True), T0)


def test_appends_get_unique_ids_without_rescanning(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = wh.history(history.ORDERS_TABLE)
    rows = [(f"O{i}", "n", "e", "C", float(i), "Card", "PLACED", T0, T0) for i in range(50)]
    batch = spark.createDataFrame(rows, schemas.BRONZE_ORDERS).repartition(5)
    for _ in range(3):
        table.append(batch, T0)
    ids = [r["row_id"] for r in table.rows().select("row_id").collect()]
    assert len(ids) == 150 and len(set(ids)) == 150
    ranges = (spark.read.option("recursiveFileLookup", "true").parquet(f"{table.own}/row_ranges")
              .agg(F.max("next_row_id")).collect()[0][0])
    assert ranges == max(ids) + 1
    assert table.current().count() == 150


def test_failed_refresh_keeps_the_old_rows(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path / "house"))
    name = "silver.excel_orders_cleaned"
    empty = spark.createDataFrame([], schemas.TABLES[name])
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema])
    house.full_refresh(name, row)
    broken = row.withColumn(row.columns[0], F.raise_error(F.lit("broken input")).cast("string"))
    for write in (house.full_refresh, house.replace, lambda n, d: house.write_partitioned(n, d, ["city"])):
        with pytest.raises(Exception, match="broken input"):
            write(name, broken)
        assert house.read(name).count() == 1


def test_failed_reload_keeps_the_history_table(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path / "house"))
    table = house.history("bronze.excel_orders")
    schema = schemas.TABLES["bronze.excel_orders"]
    row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    table.append(row, T0)
    with pytest.raises(Exception, match="broken workbook"):
        table.reload(row.withColumn("city", F.raise_error(F.lit("broken workbook")).cast("string")), T0)
    assert table.current().count() == 1
