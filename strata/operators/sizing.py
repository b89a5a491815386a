"""Size-checked broadcast.

A side is broadcast only after its size is checked against a bound.  The check
first reads Catalyst's size estimate of the optimised plan (for a file scan
this is the files' size, an upper bound even after filters; no job runs).  When
the estimate is over the byte bound, the rows are counted (one short job,
reading at most ``max_rows + 1`` rows) and the side is broadcast only if the
count is under the row bound.  Past both bounds the plain DataFrame is
returned and Spark's planner shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Byte bound on the estimated size of a broadcast side.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Row bound for broadcasting a side whose byte estimate is not conclusive.
BROADCAST_MAX_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's estimate of the plan's output size in bytes, when available."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` is provably small, else ``df``."""
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows
