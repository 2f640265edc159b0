"""Skew-robust row windows for time series keyed by a few hot keys.

A row window such as "the last 50 ticks of a pair" is, in plain Spark, one
window partition per pair, i.e. one task holding every row of the pair.  With
a pair that holds a third of all rows that task is the whole job.  This module
splits each key's ordered rows into blocks of roughly ``target_rows`` rows and
copies into every block the rows just before it that its frames need, so the
window runs per ``(key, block)`` with exactly the plain result.

How blocks are cut:

* Each row gets a coarse position: whole seconds of its timestamp, or, for
  rows with a NULL timestamp (which sort last), ``id`` in groups of 1024.
  Coarse positions never reorder rows, they only group equal neighbours.
* Per key and segment (timed rows, then untimed rows) one small aggregate
  gives the range and row count, from which a histogram unit (about 64 rows
  on average) and a block width (about ``target_rows`` rows) are chosen, so a
  hot key gets many narrow blocks and a quiet key one block.
* A histogram of rows per unit (partially aggregated before its shuffle, and
  about 64 times smaller than the data) gives each block its row count and
  its "tail": the smallest suffix of whole units holding at least
  ``lookback`` rows.  Tail rows are copied into each following block whose start lies less
  than ``lookback`` rows later; a block with fewer rows passes all of them.
* The per-block table has one row per block, is counted, and is broadcast
  when it is small; beyond the limit it is joined with a shuffle.

The big data crosses the network once, hash-partitioned by ``(key, block)``;
later windows on ``(key, block, ...)`` reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.joins import BROADCAST_ROW_LIMIT, join_null_safe
from feedworks.operators.parallel import TASK_ROWS

# Rows per block on a cluster: large enough that block overheads vanish,
# small enough that a few blocks sort comfortably inside one task.  A session
# may set ``feedworks.blockRows`` instead.
DEFAULT_BLOCK_ROWS = 2 * TASK_ROWS
BLOCK_ROWS_CONF = "feedworks.blockRows"


def block_rows(spark, target_rows: int | None = None) -> int:
    """The block size: the argument, else the session setting, else the default."""
    if target_rows is not None:
        return int(target_rows)
    return int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))
UNTIMED_GROUP = 1024
# Rows per histogram unit aimed for: tails (the context copied forward) hold
# ``lookback`` rows plus at most one unit, and the histogram is this many
# times smaller than the data.
UNIT_ROWS = 64

SEG = "_seg"        # 0 for rows with a timestamp, 1 for rows without
POS = "_pos"        # fine position inside the segment (seconds, or id groups)
UNIT = "_unit_pos"  # histogram unit: the fine position divided by the key's unit
BLOCK_SEG = "_bseg"  # segment of the block a row (or its copy) belongs to
BLOCK = "_blk"      # block number inside that segment
CONTEXT = "_ctx"    # True for a copy that only serves as earlier context


def epoch_seconds(ts):
    """Whole seconds since 1970 of a TIMESTAMP_NTZ, without any time-zone step."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def with_coarse_position(df: DataFrame, ts: str, tiebreak: str) -> DataFrame:
    return (df.withColumn(SEG, F.when(F.col(ts).isNull(), F.lit(1)).otherwise(F.lit(0)))
            .withColumn(POS, F.when(F.col(ts).isNull(),
                                    F.floor(F.col(tiebreak) / UNTIMED_GROUP).cast("bigint"))
                        .otherwise(epoch_seconds(F.col(ts)))))


def order_columns(ts: str, tiebreak: str):
    """Ascending order with NULL timestamps last, ties by ``tiebreak``."""
    return [F.col(ts).asc_nulls_last(), F.col(tiebreak).asc_nulls_last()]


def assign_blocks(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, lookback: int,
                  target_rows: int = DEFAULT_BLOCK_ROWS,
                  broadcast_limit: int = BROADCAST_ROW_LIMIT,
                  max_blocks: int | None = None) -> tuple[DataFrame, bool]:
    """Return ``df`` with block columns, plus context copies for ``lookback`` rows.

    Every input row appears once with ``_ctx = false``.  Rows needed as the
    ``lookback`` preceding rows of a later block appear again with that
    block's ``(_bseg, _blk)`` and ``_ctx = true``.  A window partitioned by
    ``keys + [_bseg, _blk]`` and ordered by :func:`order_columns` then gives,
    on the rows with ``_ctx = false``, the same frames of up to ``lookback``
    preceding rows as a window over ``keys`` alone.  The second value says
    whether the per-block tables were small enough to broadcast.

    ``max_blocks`` is an upper bound on the number of blocks when the caller
    knows one (each key and segment gives at most ``rows / target_rows + 1``
    blocks); without it the block table is counted.
    """
    keys = list(keys)
    seg_keys = keys + [SEG]
    positioned = with_coarse_position(df, ts, tiebreak)

    # Per key and segment: range and rows decide the histogram unit (about
    # UNIT_ROWS rows per unit) and the block width in units (about
    # ``target_rows`` rows per block).  One row per key and segment.
    span = F.col("_pmax") - F.col("_pmin") + 1
    one = F.lit(1).cast("bigint")
    stats = (positioned.groupBy(*seg_keys)
             .agg(F.min(POS).alias("_pmin"), F.max(POS).alias("_pmax"),
                  F.count(F.lit(1)).alias("_rows"))
             .withColumn("_unit", F.greatest(one, F.floor(span.cast("double") * UNIT_ROWS
                                                           / F.col("_rows")).cast("bigint")))
             .withColumn("_width", F.greatest(one, F.ceil(
                 (span / F.col("_unit")).cast("double") * target_rows / F.col("_rows"))
                 .cast("bigint")))
             .select(*seg_keys, "_pmin", "_unit", "_width"))
    n_blocks = max_blocks
    small_stats = True if max_blocks is not None and max_blocks <= broadcast_limit else None

    def placed(frame: DataFrame, broadcast: bool) -> DataFrame:
        q = F.floor((F.col(POS) - F.col("_pmin")) / F.col("_unit")).cast("bigint")
        return (join_null_safe(frame, stats, seg_keys, broadcast_right=broadcast)
                .withColumn(UNIT, q)
                .withColumn(BLOCK, F.floor(F.col(UNIT) / F.col("_width")).cast("bigint"))
                .drop("_pmin", "_unit", "_width"))

    hist = (placed(positioned.select(*seg_keys, POS), small_stats is not False)
            .groupBy(*seg_keys, BLOCK, UNIT).agg(F.count(F.lit(1)).alias("_n")))
    blk_keys = keys + [SEG, BLOCK]

    # Tail of each block: histogram units from the end until ``lookback`` rows.
    by_unit_desc = Window.partitionBy(*blk_keys).orderBy(F.col(UNIT).desc())
    tails = (hist.withColumn("_rev", F.sum("_n").over(by_unit_desc))
             .groupBy(*blk_keys)
             .agg(F.sum("_n").alias("_count"),
                  F.min(UNIT).alias("_first"),
                  F.max(F.when(F.col("_rev") >= lookback, F.col(UNIT))).alias("_tail")))
    tails = tails.withColumn("_tail", F.coalesce("_tail", "_first"))

    # Following blocks that start fewer than ``lookback`` rows after this block ends.
    in_order = Window.partitionBy(*keys).orderBy(SEG, BLOCK)
    blocks = tails.withColumn("_cum", F.sum("_count").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    if lookback > 0:
        following = F.collect_list(F.struct(F.col(SEG).alias("s"), F.col(BLOCK).alias("b"),
                                            (F.col("_cum") - F.col("_count")).alias("start")))
        near = F.filter("_next", lambda x: x["start"] < F.col("_cum") + lookback)
        blocks = (blocks.withColumn("_next", following.over(in_order.rowsBetween(1, lookback)))
                  .withColumn("_targets", F.transform(near, lambda x: F.struct(
                      x["s"].alias("s"), x["b"].alias("b")))))
    else:
        blocks = blocks.withColumn("_targets", F.expr("array()").cast(
            "array<struct<s:int,b:bigint>>"))
    blocks = blocks.select(*blk_keys, "_tail", "_targets")

    if n_blocks is None:
        n_blocks = blocks.count()
    small = n_blocks <= broadcast_limit
    rows = placed(positioned, small)
    rows = join_null_safe(rows, blocks, blk_keys, broadcast_right=small)
    own = F.array(F.struct(F.col(SEG).alias("s"), F.col(BLOCK).alias("b"), F.lit(False).alias("c")))
    copies = F.transform("_targets", lambda x: F.struct(x["s"].alias("s"), x["b"].alias("b"),
                                                         F.lit(True).alias("c")))
    placement = F.when(F.col(UNIT) >= F.col("_tail"), F.concat(own, copies)).otherwise(own)
    out = (rows.withColumn("_place", F.explode(placement))
           .withColumn(BLOCK_SEG, F.col("_place.s"))
           .withColumn(BLOCK, F.col("_place.b"))
           .withColumn(CONTEXT, F.col("_place.c"))
           .drop("_place", "_tail", "_targets", POS, SEG, UNIT))
    return out, small


def block_partition(keys: Sequence[str]) -> list[str]:
    return list(keys) + [BLOCK_SEG, BLOCK]
