"""Headline, health, KPI, freshness and table-summary reports.

Each report is a handful of global aggregates.  Several sources are combined
with ``unionByName`` of one-row aggregates, never with joins, so a silent or
empty source still yields its row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import scalars as X

DEGREES = "°C"


def _celsius(x: Column) -> Column:
    return F.concat(X.one_decimal(x), F.lit(DEGREES))


def report_headlines(prices: DataFrame, developers: DataFrame, weather: DataFrame) -> DataFrame:
    """One row of headline figures over the three scheduled reports.

    The three (small) report frames are tagged and unioned, then reduced by
    one global aggregation, instead of cross-joining one-row frames.
    """
    p = prices.select(F.lit("p").alias("_src"))
    d = developers.select(F.lit("d").alias("_src"), "rank", "actor")
    w = weather.select(F.lit("w").alias("_src"), "data_points", "min_temperature",
                       "max_temperature", "avg_temperature")
    rows = p.unionByName(d, allowMissingColumns=True).unionByName(w, allowMissingColumns=True)
    is_d, is_w = F.col("_src") == "d", F.col("_src") == "w"
    agg = rows.agg(
        F.count_if(F.col("_src") == "p").alias("num_coins"),
        F.count_if(is_d).alias("top_developers"),
        F.max_by(F.when(is_d, F.struct("actor")), F.when(is_d, -F.col("rank"))).alias("_top"),
        F.count_if(is_w).alias("num_cities"),
        F.sum(F.when(is_w, F.col("data_points"))).cast("bigint").alias("total_data_points"),
        F.min(F.when(is_w, F.col("min_temperature"))).alias("_tmin"),
        F.max(F.when(is_w, F.col("max_temperature"))).alias("_tmax"),
        F.avg(F.when(is_w, F.col("avg_temperature"))).alias("_tavg"))
    return agg.select(
        "num_coins", "top_developers",
        F.when(F.col("top_developers") > 0, F.col("_top.actor")).otherwise(F.lit("N/A"))
        .alias("most_active"),
        "num_cities",
        F.coalesce("total_data_points", F.lit(0).cast("bigint")).alias("total_data_points"),
        F.concat(_celsius(F.col("_tmin")), F.lit(" to "), _celsius(F.col("_tmax")))
        .alias("temperature_range"),
        _celsius(F.col("_tavg")).alias("avg_temperature"))


def feed_health(daily: DataFrame, activity: DataFrame, as_of: datetime) -> DataFrame:
    """Record counts, newest day, lag behind ``as_of`` and days with data per pipeline."""
    crypto = daily.agg(F.lit("crypto_prices").alias("pipeline"),
                       F.count(F.lit(1)).alias("total_records"),
                       F.max("day").alias("latest_record"),
                       F.count_distinct("day").alias("days_with_data"))
    github = activity.agg(F.lit("github_events").alias("pipeline"),
                          F.count(F.lit(1)).alias("total_records"),
                          F.max("activity_date").cast("timestamp_ntz").alias("latest_record"),
                          F.count_distinct("activity_date").alias("days_with_data"))
    both = crypto.unionByName(github)
    return both.select("pipeline", "total_records", "latest_record",
                       X.seconds_between(X.ts_literal(as_of), F.col("latest_record")).alias("lag"),
                       "days_with_data")


def _kpi_counts(daily: DataFrame, activity: DataFrame, as_of: datetime, approximate: bool):
    start = F.lit(X.lookback_start(as_of, days=30, from_midnight=True).date())
    recent = activity.filter(F.col("activity_date") > start)
    if approximate:
        # DataSketches HLL with 2^16 buckets: exact below a few thousand values
        # (list and set modes), about 0.4 % error above.  The sketch skips empty
        # strings, so every value gets a prefix; NULL stays NULL.
        def distinct(c):
            return F.expr(f"hll_sketch_estimate(hll_sketch_agg(concat('=', {c}), 16))")
    else:
        def distinct(c):
            return F.count_distinct(c)
    volume = daily.agg(F.sum("data_points").alias("v"))
    coins = daily.agg(distinct("coin").alias("v"))
    devs = recent.agg(distinct("actor").alias("v"))
    return volume, coins, devs


def kpi_dashboard(daily: DataFrame, activity: DataFrame, as_of: datetime) -> DataFrame:
    """Three executive KPI rows as text."""
    volume, coins, devs = _kpi_counts(daily, activity, as_of, approximate=False)
    return (volume.select(F.lit("Data Volume").alias("metric"),
                          F.lit("Total Records Processed").alias("description"),
                          F.format_number("v", 0).alias("value"))
            .unionByName(coins.select(F.lit("Active Cryptocurrencies").alias("metric"),
                                      F.lit("Unique coins tracked").alias("description"),
                                      F.col("v").cast("string").alias("value")))
            .unionByName(devs.select(F.lit("Developer Activity").alias("metric"),
                                     F.lit("Active developers (30d)").alias("description"),
                                     F.col("v").cast("string").alias("value"))))


def approx_kpi_dashboard(daily: DataFrame, activity: DataFrame, as_of: datetime) -> DataFrame:
    """The KPI counts as numbers, with sketch-based distinct counts."""
    volume, coins, devs = _kpi_counts(daily, activity, as_of, approximate=True)
    return (volume.select(F.lit("Data Volume").alias("metric"), F.col("v").cast("double").alias("value"))
            .unionByName(coins.select(F.lit("Active Cryptocurrencies").alias("metric"),
                                      F.col("v").cast("double").alias("value")))
            .unionByName(devs.select(F.lit("Developer Activity").alias("metric"),
                                     F.col("v").cast("double").alias("value"))))


FEED_SOURCES = (("crypto", "ticks"), ("github", "dev_events"), ("weather", "weather_obs"))


def source_freshness(tables: dict[str, DataFrame], as_of: datetime, hours: float = 1) -> DataFrame:
    """Rows and newest poll time per feed in the last ``hours``; silent feeds report 0 and NULL."""
    start = X.ts_literal(X.lookback_start(as_of, hours=hours))
    out = None
    for source, name in FEED_SOURCES:
        part = (tables[name].filter(F.col("timestamp") > start)
                .agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("records_last_hour"),
                     F.max("timestamp").alias("latest_record")))
        out = part if out is None else out.unionByName(part)
    return out


RAW_TABLE_NAMES = (("raw_crypto_prices", "ticks"), ("raw_github_events", "dev_events"),
                   ("raw_weather_data", "weather_obs"))


def table_summary(tables: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    """Row count and newest poll time per non-empty raw table, ordered by name."""
    out = None
    for table_name, name in RAW_TABLE_NAMES:
        part = tables[name].agg(F.lit(table_name).alias("table_name"),
                                F.count(F.lit(1)).alias("record_count"),
                                F.max("timestamp").alias("last_updated"))
        out = part if out is None else out.unionByName(part)
    return (out.filter(F.col("record_count") > 0)
            .withColumn("migration_date", X.ts_literal(as_of))
            .orderBy("table_name"))


def feed_outages(raw: dict[str, DataFrame], as_of: datetime, limit_hours: float = 6) -> DataFrame:
    """Silences longer than ``limit_hours`` (at least 1) per pair, per city and in the activity feed.

    A silence longer than an hour never lies within one clock hour.  Each
    series is therefore reduced to the first and last poll time of each hour
    before its hours are put in order, so the busiest series costs no more
    than the hours it spans.  A silence that lasts at ``as_of`` has no end.
    """
    series = [("crypto", raw["ticks"], F.col("pair")), ("github", raw["dev_events"], F.lit("all")),
              ("weather", raw["weather_obs"], F.col("city"))]
    hours = None
    for feed, rows, name in series:
        part = (rows.filter(F.col("timestamp") <= X.ts_literal(as_of))
                .groupBy(F.lit(feed).alias("feed"), name.alias("series"), X.hour_of(F.col("timestamp")).alias("hour"))
                .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from")))
        hours = part if hours is None else hours.unionByName(part)
    following = F.lead("first").over(Window.partitionBy("feed", "series").orderBy("hour"))
    gaps = hours.withColumn("silent_until", following)
    micros = F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.coalesce("silent_until", X.ts_literal(as_of)))
    return (gaps.withColumn("hours_silent", micros / F.lit(3.6e9)).filter(F.col("hours_silent") > limit_hours)
            .select("feed", "series", "silent_from", "silent_until", "hours_silent"))
