"""Mixing sources to target weights by weighted fair queueing.

Every source queues its shuffled documents. A document's virtual finish time is
the number of words its source has sent by then, divided by the source's target,
so all sources reach their target at time 1. The mix is the global order by
finish time, cut off at the total budget. The document that a cut-off goes through is
taken if its middle lies before it, so a source ends within half a document of its
share. A source whose target exceeds its size
queues its documents again, three times at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.llm.tables import WORD, corpus_table, stored

MAX_REPEATS = 3
SEED = 17


def measured(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``size`` (words in the text, 0 for null) and ``_key`` (a shuffled position)."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_key": F.xxhash64("doc_id", "text", F.lit(seed))})


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from its ``source_size``: shares of the total by weight.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn. No
    target exceeds MAX_REPEATS times the source's size; what is cut off goes to the
    others by weight. Sources in order of size / weight reach their limit first, so
    the level at which the rest share is found from running totals over that order.
    The table has one row per source.
    """
    by_name, by_limit = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("_level", F.asc_nulls_last("source"))
    so_far = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, Window.unboundedFollowing)
    limits = (sizes.withColumn("_weight", (F.row_number().over(by_name) - 1) % 3 + 1)
              .withColumn("_level", MAX_REPEATS * F.col("source_size") / F.col("_weight")))
    shared = limits.withColumn("_share", (
        F.sum("source_size").over(Window.partitionBy())
        - MAX_REPEATS * F.coalesce(F.sum("source_size").over(so_far), F.lit(0))) / F.sum("_weight").over(rest))
    level = F.max(F.when(F.col("_share") <= F.col("_level"), F.col("_share"))).over(Window.partitionBy())
    return shared.select("source", "source_size", F.least(
        (MAX_REPEATS * F.col("source_size")).cast("double"), F.col("_weight") * level).alias("target"))


def queued(docs: DataFrame, sizes: DataFrame, n: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``_sent``: words its source has sent after this document.

    ``docs`` comes from :func:`measured` and has n rows; ``sizes`` holds the same rows
    without their wide columns. Running totals are taken within about sqrt(n) slices of
    each source's shuffled order and shifted by the earlier slices' totals, so no task
    holds a whole source. The join and the running totals share one shuffle.
    """
    part = {"_name": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
            "_slice": F.pmod("_key", F.lit(math.isqrt(n) + 1))}
    slices = sizes.withColumns(part).groupBy("source", *part).agg(F.sum("size").alias("_in_slice"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_in_slice").alias("source_size")))
    earlier = F.sum("_in_slice").over(Window.partitionBy("source").orderBy("_slice")) - F.col("_in_slice")
    shifts = slices.withColumn("_before", earlier).alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        *part, "_before", "source_size", "target")
    joined = docs.drop("source_size", "target").withColumns(part).join(shifts, list(part))
    order = Window.partitionBy(*part).orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("_sent", F.sum("size").over(order) + F.col("_before")).drop(*part, "_before")


def finish_times():
    """Virtual finish times of a document's first, second and third turn."""
    return F.array(*[F.try_divide(F.col("_sent") + turn * F.col("source_size"), F.col("target"))
                     for turn in range(MAX_REPEATS)])


def middle(finish):
    """The virtual time at which half of a document has been sent."""
    return finish - F.try_divide(F.col("size") / 2, F.col("target"))


def cut_off(queue: DataFrame, n: int) -> float:
    """The virtual time at which the mix has used its budget, the total of all targets.

    Totals per narrow band of the documents' middle times show the band where the budget ends;
    only that band's rows, about sqrt(n), are then added up one by one.
    """
    turns = queue.filter("size > 0").select("size", "target", F.explode(finish_times()).alias("finish"))
    turns = turns.select("size", middle(F.col("finish")).alias("finish")).filter("finish IS NOT NULL")
    turns = turns.withColumn("band", F.floor(F.col("finish") * (math.isqrt(n) + 1)))
    budget = queue.agg(F.sum("size")).first()[0] or 0
    bands = turns.groupBy("band").agg(F.sum("size").alias("size"), F.max("finish").alias("last"))
    bands = bands.withColumn("used", F.sum("size").over(Window.orderBy("band")))
    full = bands.filter(F.col("used") <= budget).agg(F.max("band"), F.max("used"), F.max("last")).first()
    band, used, last = full[0] if full[0] is not None else -1, full[1] or 0, full[2] or 0.0
    following = bands.filter(F.col("band") > band).agg(F.min("band")).first()[0]
    if following is None:
        return last
    within = turns.filter(F.col("band") == following).withColumn("used", F.sum("size").over(Window.orderBy("finish")))
    return within.filter(F.col("used") - F.col("size") / 2 <= budget - used).agg(F.max("finish")).first()[0] or last


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: documents in order of virtual finish time, repeated as often as they are taken.

    ``docs`` needs doc_id, text and source; its columns are returned as they are.
    Documents without words have no weight in the mix and are left out, a null
    source is a source of its own, equal finish times are taken or left together,
    and an empty table stays empty.
    """
    rows = measured(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source")).drop("text")
    sizes = stored(rows.drop("_row"), "mixing")
    n = sizes.count()
    end = cut_off(queued(sizes, sizes, n), n)
    turns = queued(rows, sizes, n).filter("size > 0").select("_row", "size", "target", F.explode(finish_times()).alias("_finish"))
    return turns.filter(middle(F.col("_finish")) <= end).orderBy("_finish").select("_row.*")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    docs = corpus_table(spark, base, "documents")
    sizes = stored(measured(docs.select("doc_id", "text", "source")).drop("text"), "mixing")
    n = sizes.count()
    queue = queued(sizes, sizes, n)
    end = cut_off(queue, n)
    taken = F.size(F.filter(finish_times(), lambda finish: middle(finish) <= end)) * F.col("size")
    return queue.select("doc_id", "size", "source_size", "target",
                        F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"))
