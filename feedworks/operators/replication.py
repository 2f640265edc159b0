"""Timestamp-cursor replication: one extract, and the whole replay over a span.

The cursor copy reads rows with ``timestamp > cursor`` and moves the cursor
to the largest timestamp read.  Rows that arrive late (old timestamp) or tie
with the cursor are never picked up; the replay shows which.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import scalars as X
from feedworks.sources.lake import lake_staging_ticks


def incremental_extract(raw: DataFrame, cursor: datetime,
                        staging=lake_staging_ticks) -> tuple[DataFrame, datetime]:
    """Rows with ``cursor < timestamp <= M`` in the staging layout, and the next cursor M.

    M is fixed first (one pushed-down aggregate returning a single value),
    then the rows are read for ``(cursor, M]``, so rows and cursor agree even
    while rows keep arriving.  With nothing new the cursor stays.
    """
    after = raw.filter(F.col("timestamp") > X.ts_literal(cursor))
    newest = after.agg(F.max("timestamp").alias("m")).first()["m"]
    if newest is None:
        return staging(after.limit(0)).withColumn("new_cursor", X.ts_literal(cursor)), cursor
    rows = after.filter(F.col("timestamp") <= X.ts_literal(newest))
    return staging(rows).withColumn("new_cursor", X.ts_literal(newest)), newest


def replicate_by_cursor(raw: DataFrame, start: datetime, as_of: datetime,
                        interval_seconds: int = 10, first_lookback_minutes: int = 5,
                        polls_per_chunk: int = 8640) -> DataFrame:
    """When, if ever, each timed tick is copied by a cursor poll every ``interval_seconds``.

    The poll-by-poll loop has a closed form.  The cursor after poll k is
    ``max(c0, G(p_k))`` where ``G(p)`` is the newest timestamp among ticks
    inserted by ``p``.  A tick becomes visible at its first poll
    ``k0 = ceil((created_at - start) / interval)``; it is copied there exactly
    when its timestamp is above the cursor left by poll ``k0 - 1``, and never
    otherwise, because the cursor only grows.

    ``G`` is a running maximum over per-poll maxima: computed per chunk of
    polls, plus the maximum of all earlier chunks, so no single task sees
    the whole span.
    """
    step = interval_seconds * 1_000_000
    c0 = start - timedelta(minutes=first_lookback_minutes)
    timed = raw.filter(F.col("timestamp").isNotNull()).select("id", "timestamp", "created_at")
    since = F.timestamp_diff("MICROSECOND", X.ts_literal(start), F.col("created_at"))
    k0 = F.greatest(F.lit(0).cast("bigint"), F.ceil(since / F.lit(step)).cast("bigint"))
    timed = timed.withColumn("_k", k0)

    per_poll = timed.groupBy("_k").agg(F.max("timestamp").alias("_m"))
    per_poll = per_poll.withColumn("_chunk", F.floor(F.col("_k") / polls_per_chunk))
    chunk_max = per_poll.groupBy("_chunk").agg(F.max("_m").alias("_cm"))
    earlier_chunks = chunk_max.select(
        "_chunk", F.max("_cm").over(Window.orderBy("_chunk")
                                    .rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = Window.partitionBy("_chunk").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    cursor_before = (per_poll.withColumn("_run", F.max("_m").over(within))
                     .join(earlier_chunks, "_chunk")
                     .select("_k", F.greatest(F.col("_run"), F.col("_before"),
                                              X.ts_literal(c0)).alias("_cursor")))
    poll_time = F.timestamp_add("SECOND", F.col("_k") * interval_seconds, X.ts_literal(start))
    joined = timed.join(cursor_before, "_k")
    copied = F.when((poll_time <= X.ts_literal(as_of)) & (F.col("timestamp") > F.col("_cursor")),
                    poll_time)
    return joined.select("id", "timestamp", "created_at", copied.alias("copied_at"))
