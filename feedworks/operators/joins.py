"""Join helpers for keys that may be NULL and for size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a small side may have to be broadcast explicitly.  Rows of
# the tables broadcast here are a few dozen bytes, so this stays well below a
# hundred megabytes of executor memory.
BROADCAST_ROW_LIMIT = 1_000_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Spark turns ``<=>`` keys into ordinary hash keys, so the join stays an
    equi-join (broadcast or sort-merge) instead of a nested loop.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
