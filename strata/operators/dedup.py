"""Latest row per key.

Expressed as ``row_number() = 1`` over a key window so Catalyst plans it as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it: each
map task forwards at most one row per key, so a hot key (a NULL id, a popular
account) costs one row per map partition in the exchange, not all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_strata_rank"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    NULL keys form one group, as in SQL window partitioning.  ``order`` should
    end in a unique column so the choice is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)
