"""The two marts and the staged ticks, kept current while rows stream in, late ones included.

Each equals its batch job over all rows so far, whatever the order of arrival,
the batches and the restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions import scalars as X
from feedworks.operators import activity as A
from feedworks.operators import market as M
from feedworks.streaming.units import UNIT, UnitStore, day_unit

HOUR_SUMS = ("pair string, hour timestamp_ntz, price decimal(38,8), prices long, bid decimal(38,8), bids long, "
             "ask decimal(38,8), asks long, spread decimal(38,8), spreads long, spread_percentage double, "
             "spread_percentages long, volume decimal(38,8), data_points long")
MART = ("pair string, hour timestamp_ntz, avg_price double, avg_bid double, avg_ask double, avg_spread double, "
        "avg_spread_percentage double, total_volume decimal(30,8), data_points long, prev_hour_price double, "
        "pct_change double, prev_hour_volume decimal(30,8), volume_pct_change double, prev_hour_spread_pct double, "
        "spread_pct_change double, daily_avg_price double, daily_min_price double, daily_max_price double, "
        "daily_avg_spread_pct double, daily_total_volume decimal(30,8), hourly_intervals long, "
        "volatility_level string, volume_trend string")
STAGED = ("id long, type string, pair string, price decimal(20,8), bid decimal(20,8), ask decimal(20,8), "
          "high decimal(20,8), low decimal(20,8), volume decimal(20,8), timestamp timestamp_ntz, source string, "
          "year int, month int, day int, spread decimal(21,8), spread_percentage double, ma_20 double, ma_50 double, "
          "daily_range decimal(21,8), vwap double")
DAY_EVENTS = "id string, event_type string, actor string, repo string, created_at date"
DEVELOPERS = ("activity_date date, actor string, total_events long, unique_repos long, push_events long, "
              "pr_events long, issue_events long")
#: Rows before a tick that its moving averages reach.
REACH = max(M.PERIODS) - 1
#: A day of staged ticks is split into this many units by pair, and a late tick rewrites one of them. Feeds with
#: many gigabytes a day should have more. It must stay the same for the life of a table.
PAIR_UNITS = 4


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _units(rows: DataFrame) -> list[str]:
    return [row[0] for row in rows.select(UNIT).distinct().collect()]


# ---------------------------------------------------------------- hourly mart


def hour_sums(ticks: DataFrame) -> DataFrame:
    """Sums and counts per pair and hour, which can be added up in any order."""
    staged = M.quote_metrics(M.ticker_rows(ticks))
    both = [(F.sum(c).cast("decimal(38,8)").alias(c), F.count(c).alias(f"{c}s")) for c in ("price", "bid", "ask", "spread")]
    return (staged.groupBy("pair", X.hour_of(F.col("timestamp")).alias("hour"))
            .agg(*[x for pair in both for x in pair], F.sum("spread_percentage").alias("spread_percentage"),
                 F.count("spread_percentage").alias("spread_percentages"), F.sum("volume").cast("decimal(38,8)").alias("volume"), F.count(F.lit(1)).alias("data_points")))


def _hourly(sums: DataFrame) -> DataFrame:
    """The hourly rollup that the sums stand for."""
    return sums.select(
        UNIT, "pair", "hour", *[X.ratio(F.col(c), F.col(f"{c}s")).alias(f"avg_{c}") for c in ("price", "bid", "ask", "spread")],
        X.ratio(F.col("spread_percentage"), F.col("spread_percentages")).alias("avg_spread_percentage"),
        F.col("volume").cast("decimal(30,8)").alias("total_volume"), "data_points")


def update_hourly_mart(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a batch of ticks to the hourly mart under ``path``.

    The hours of the batch's days are added up anew. The mart is rebuilt for those days
    and for the days that hold a changed pair's next hour, whose changes refer to them. Of
    all other hours only each pair's newest before a rebuilt day is needed.
    """
    store = UnitStore(spark, path)
    if batch_id <= store.batch:
        return
    added = hour_sums(batch).withColumn(UNIT, day_unit(F.col("hour"))).persist()
    try:
        days = _units(added)
        if not days:
            return
        names = _columns(HOUR_SUMS)
        merged = (store.read("hours", HOUR_SUMS, days).unionByName(added).groupBy(UNIT, "pair", "hour")
                  .agg(*[F.sum(c).cast(added.schema[c].dataType).alias(c) for c in names[2:]])).persist()
        others = store.read("hours", HOUR_SUMS, {u for t, u in store.folders if t == "hours"} - set(days))
        everything = others.unionByName(merged)
        by_pair = Window.partitionBy("pair").orderBy(UNIT)
        following = (everything.select("pair", UNIT).distinct().withColumn("next", F.lead(UNIT).over(by_pair))
                     .filter(F.col(UNIT).isin(days) & F.col("next").isNotNull()))
        rebuilt = sorted(set(days) | {row[0] for row in following.select("next").distinct().collect()})
        hourly = _hourly(everything)
        inside = F.col(UNIT).isin(rebuilt)
        # The number of rebuilt days before an hour tells which of them it precedes.
        gap = F.size(F.filter(F.array(*map(F.lit, rebuilt)), lambda day: day < F.col(UNIT)))
        newest = (hourly.filter(~inside).groupBy("pair", gap.alias("_gap"))
                  .agg(F.max_by(F.struct(*hourly.columns), F.struct(UNIT, "hour")).alias("row")).select("row.*"))
        mart = M.hourly_market_analytics(hourly.filter(inside).unionByName(newest)).withColumn(UNIT, day_unit(F.col("hour")))
        store.publish(batch_id, {"hours": (merged, days), "mart": (mart.filter(F.col(UNIT).isin(rebuilt)), rebuilt)})
        merged.unpersist()
    finally:
        added.unpersist()


def hourly_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart as of the last finished batch."""
    return UnitStore(spark, path).read("mart", MART).select(_columns(MART))


# ---------------------------------------------------------------- staged ticks


def _tick_unit() -> Column:
    """A tick's unit: its pair's part, then its day, so that a pair's units sort by time."""
    part = F.lpad(F.pmod(F.xxhash64("pair"), F.lit(PAIR_UNITS)).cast("string"), 2, "0")
    return F.concat(part, F.lit("-"), day_unit(F.col("timestamp")))


def _as_raw(staged: DataFrame) -> DataFrame:
    """Staged rows with the column names of raw ticks."""
    return staged.withColumnRenamed("price", "last").select(
        UNIT, "id", "type", "pair", "last", "bid", "ask", "high", "low", "volume", "timestamp", "source")


def update_staged_ticks(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a batch of ticks to the staged ticks under ``path``.

    A tick changes the running price of the rest of its day and the averages of the REACH
    rows after it. A small table of rows per pair and unit tells which later units those
    rows lie in, and which earlier ones the rebuilt units look back to. Only these are read.
    """
    store = UnitStore(spark, path)
    if batch_id <= store.batch:
        return
    added = M.ticker_rows(batch).withColumn(UNIT, _tick_unit()).persist()
    try:
        touched = _units(added)
        if not touched:
            return
        sizes = "pair string, n long"
        counts = added.groupBy(UNIT, "pair").agg(F.count(F.lit(1)).alias("n"), F.lit(True).alias("new"))
        merged = (store.read("sizes", sizes).withColumn("new", F.lit(False)).unionByName(counts)
                  .groupBy(UNIT, "pair").agg(F.sum("n").alias("n"), F.max("new").alias("new")))
        in_time = Window.partitionBy("pair").orderBy(UNIT)
        ends = merged.withColumn("end", F.sum("n").over(in_time)).persist()
        start = F.col("end") - F.col("n")
        last_new = F.max(F.when(F.col("new"), F.col("end"))).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
        rebuilt = sorted(set(touched) | set(_units(ends.withColumn("_last", last_new).filter(start < F.col("_last") + REACH))))
        next_start = F.min(F.when(F.col(UNIT).isin(rebuilt), start)).over(in_time.rowsBetween(1, Window.unboundedFollowing))
        before = _units(ends.withColumn("_next", next_start).filter(F.col("_next") < F.col("end") + REACH))
        known = _as_raw(store.read("staged", STAGED, {*rebuilt, *before}))
        rows = known.unionByName(added.select(known.columns))
        staged = M.stage_ticks(rows).withColumn(UNIT, _tick_unit()).filter(F.col(UNIT).isin(rebuilt))
        store.publish(batch_id, {"staged": (staged, rebuilt),
                                 "sizes": (ends.filter(F.col(UNIT).isin(touched)).select(UNIT, "pair", "n"), touched)})
        ends.unpersist()
    finally:
        added.unpersist()


def staged_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The staged ticks as of the last finished batch."""
    return UnitStore(spark, path).read("staged", STAGED).select(_columns(STAGED))


# ---------------------------------------------------------------- developer activity


def update_developer_activity(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a batch of events to the developer activity mart under ``path``.

    Distinct ids and repositories cannot be added up, so each day's different events are
    kept in the few columns that the mart counts. Only days with new events are rebuilt.
    """
    store = UnitStore(spark, path)
    if batch_id <= store.batch:
        return
    added = batch.select("id", "event_type", "actor", "repo", F.to_date("created_at").alias("created_at"))
    added = added.withColumn(UNIT, day_unit(F.col("created_at"))).distinct().persist()
    try:
        days = _units(added)
        if not days:
            return
        events = store.read("events", DAY_EVENTS, days).unionByName(added).distinct().persist()
        mart = A.developer_activity(events).withColumn(UNIT, day_unit(F.col("activity_date")))
        store.publish(batch_id, {"events": (events, days), "mart": (mart, days)})
        events.unpersist()
    finally:
        added.unpersist()


def developer_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart as of the last finished batch."""
    return UnitStore(spark, path).read("mart", DEVELOPERS).select(_columns(DEVELOPERS))


def start_updates(rows_stream: DataFrame, update, path: str, checkpoint: str, available_now: bool = False,
                  every: str = "1 minute"):
    """Build the stream that passes each batch of rows to one of the update functions above."""
    def each(batch: DataFrame, batch_id: int) -> None:
        update(batch.sparkSession, batch, batch_id, path)

    writer = (rows_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
              .queryName(update.__name__))
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
