"""How rows are dealt to tasks: enough tasks for costly rows, and none with too many rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

#: Rows that one task sorts at a time, about. A staged tick takes up to 1 KB while it is sorted and windowed.
TASK_ROWS = 250_000


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffle ``df``, of about ``rows`` rows, by ``keys`` into tasks of at most a few times TASK_ROWS rows.

    The number of tasks then grows with the rows, where the session's number of shuffle
    partitions would let each task grow. Twice as many as needed leave room for keys that
    meet in one. Few rows stay as they are.
    """
    return df if rows <= TASK_ROWS else df.repartition(2 * math.ceil(rows / TASK_ROWS), *keys)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` over the cluster's cores, by ``keys`` if given, when it arrives in fewer partitions.

    JSON validation costs far more per row than the scan, so a table stored
    in one or two files would otherwise be validated by one or two tasks.
    On a large table with many files this is a no-op.  Counting the partitions
    behind a shuffle would run that shuffle, so spread before it, not after.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def filter_computed(df: DataFrame, condition) -> DataFrame:
    """Filter on a column computed by expensive expressions, evaluating them once.

    Catalyst pushes an ordinary filter below the projections that compute its
    column, inlining their expressions into the filter; for JSON validation
    that repeats the document parse several times per row, before any
    repartitioning.  Selecting rows through a generator (an array of the row
    or of nothing) is a boundary that filters cannot cross, so the
    validation runs once, in parallel, and the filter reads its result.
    """
    from pyspark.sql import functions as F

    marker = "__keep"
    kept = df.withColumn(marker, F.explode(F.when(condition, F.array(F.lit(True)))
                                           .otherwise(F.array().cast("array<boolean>"))))
    return kept.drop(marker)
