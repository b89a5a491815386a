"""Session-level helpers shared by every job.

Jobs receive a session they did not build, so each one pins the settings its
results depend on (UTC time zone) and finds a shared folder for lineage cuts,
stream checkpoints and warehouse runs.  The folder comes from
``spark.checkpoint.dir``; only when the session names none (a local test) is a
private temporary folder created and registered.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on: UTC session time and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); when
    neither is set, as in local tests, a temporary folder is made and registered.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    sc = _context(spark)
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path:
        if sc is not None and not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/strata-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_time(now: _dt.datetime | None = None) -> _dt.datetime:
    """The run's processing time: the given instant, or the current UTC time."""
    if now is None:
        return _dt.datetime.now(_dt.timezone.utc)
    if now.tzinfo is None:
        return now.replace(tzinfo=_dt.timezone.utc)
    return now


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by the Python workers, once per session.

    Operators that run Python on executors (``mapInPandas`` decoders) need
    their module there.  The package folder (this package by default) is zipped
    on the driver and added with ``addPyFile``, which is what ``--py-files``
    does for a submitted job.
    """
    import os
    import shutil

    sc = _context(spark)
    if sc is None:
        return
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (id(sc._jsc), package_dir)
    if key in _SHIPPED:
        return
    parent, name = os.path.split(package_dir)
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="strata-pkg-"), name), "zip", root_dir=parent, base_dir=name
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
