"""Folders on the cluster's file system, as far as tables need to know them."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    files, folder = _folder(spark, path)
    return files.exists(folder)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; none when it does not exist."""
    files, folder = _folder(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []


def complete_sets(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` that a job has written to the end, sorted by name."""
    return [f"{path}/{name}" for name in names_in(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]
