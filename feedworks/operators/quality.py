"""Data-quality checks: NULL rows, duplicate ids, staleness, rule suites, model tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import scalars as X


def null_rows(raw_ticks: DataFrame) -> DataFrame:
    """``crypto_nulls``: rows missing ``last`` or ``pair``, each counted once."""
    return raw_ticks.agg(F.count_if(F.col("last").isNull() | F.col("pair").isNull())
                         .alias("crypto_nulls"))


def surplus_rows(events: DataFrame, key: str = "id") -> DataFrame:
    """Rows minus distinct non-NULL keys: a NULL key and every repeat count as surplus."""
    return events.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("github_duplicates"))


def duplicate_count(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Surplus ids in stored activity and in landed activity responses."""
    return (surplus_rows(stored).select(F.lit("raw_github_events").alias("source"), "github_duplicates")
            .unionByName(surplus_rows(landed).select(F.lit("landed_responses").alias("source"),
                                                     "github_duplicates")))


def staleness_hours(raw_obs: DataFrame, as_of: datetime) -> DataFrame:
    """``weather_freshness``: fractional hours from the newest poll time to ``as_of``."""
    micros = F.timestamp_diff("MICROSECOND", F.max("timestamp"), X.ts_literal(as_of))
    return raw_obs.agg((micros / F.lit(3.6e9)).alias("weather_freshness"))


QUALITY_COLUMNS = ["table_name", "metric_name", "metric_value", "threshold", "status", "created_at"]


def quality_report(raw_ticks: DataFrame, raw_events: DataFrame, raw_obs: DataFrame,
                   as_of: datetime, freshness_hours: float = 6.0) -> DataFrame:
    """The three scheduled checks against their thresholds; a warning never fails the run."""
    checks = [
        ("raw_crypto_prices", "crypto_nulls", null_rows(raw_ticks), 0.0),
        ("raw_github_events", "github_duplicates", surplus_rows(raw_events), 0.0),
        ("raw_weather_data", "weather_freshness", staleness_hours(raw_obs, as_of), freshness_hours),
    ]
    out = None
    for table, metric, frame, threshold in checks:
        value = F.col(metric).cast("double")
        row = frame.select(F.lit(table).alias("table_name"), F.lit(metric).alias("metric_name"),
                           value.alias("metric_value"), F.lit(threshold).alias("threshold"),
                           F.when(value.isNull() | (value > threshold), "warn").otherwise("ok")
                           .alias("status"),
                           X.ts_literal(as_of).alias("created_at"))
        out = row if out is None else out.unionByName(row)
    return out


def validate_expectations(summary: DataFrame, value_set: Sequence[str],
                          coin: str = "coin", price: str = "avg_price") -> DataFrame:
    """Rule suite: not-null coin and price, price not negative, coin in the configured set.

    One aggregation computes every rule; the range and set rules skip NULLs.
    """
    allowed = F.col(coin).isin(list(value_set))
    agg = summary.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(coin).isNull()).alias("u0"),
        F.count_if(F.col(price).isNull()).alias("u1"),
        F.count_if(F.col(price) < 0).alias("u2"),
        F.count_if(F.col(coin).isNotNull() & ~allowed).alias("u3"))
    rules = [("not_null", coin), ("not_null", price), ("between", price), ("in_set", coin)]
    rows = F.array(*[F.struct(F.lit(e).alias("expectation"), F.lit(c).alias("column"),
                              F.col(f"u{i}").alias("unexpected_count"))
                     for i, (e, c) in enumerate(rules)])
    return (agg.select("n", F.inline(rows))
            .select("expectation", "column", F.col("n").alias("element_count"), "unexpected_count",
                    (F.col("unexpected_count") == 0).alias("success")))


def not_null_failures(staged: DataFrame, columns: Sequence[str] = ("pair", "price"),
                      key: str = "id") -> DataFrame:
    """One row per tested column that is NULL in a row: the column name and the row key."""
    failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                      lambda x: x.isNotNull())
    return (staged.select(F.explode(failed).alias("column_name"), key)
            .select("column_name", key))


def unique_failures(df: DataFrame, key: str = "id") -> DataFrame:
    """Each non-NULL key seen in more than one row, with its row count."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


#: How long after its poll time a row may be stored before it counts as late.
LATE_AFTER = "6 hours"


def daily_quality(raw: DataFrame, inserted: str, identity: Sequence[str]) -> DataFrame:
    """Per day of the insert time ``inserted``: rows stored, incomplete, re-sent, late and stamped ahead.

    A row is re-sent if one stored before it agrees with it in ``identity``, on any
    day; rows without a timestamp are never re-sent.  Equal rows of a day are counted
    first, so each set of copies reaches its window as one row per day.
    """
    missing = F.lit(False)
    for name in raw.columns:
        missing = missing | F.col(name).isNull()
    stamp, stored_at = F.col("timestamp"), F.col(inserted)
    copies = raw.groupBy(*identity, F.to_date(inserted).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(missing).alias("incomplete"),
        F.count_if(stored_at > stamp + F.expr(f"INTERVAL {LATE_AFTER}")).alias("late"),
        F.count_if(stamp > stored_at).alias("ahead"))
    # Only stamped rows have an earlier copy to look for; the others would all meet under one key.
    earlier = F.lag("day").over(Window.partitionBy(*identity).orderBy("day")).isNotNull()
    stamped = copies.filter(stamp.isNotNull()).withColumn("resent", F.col("records") - F.when(earlier, 0).otherwise(1))
    unstamped = copies.filter(stamp.isNull()).withColumn("resent", F.lit(0).cast("bigint"))
    counts = ("records", "incomplete", "resent", "late", "ahead")
    return stamped.unionByName(unstamped).groupBy("day").agg(*[F.sum(name).alias(name) for name in counts])


def quality_history(raw_ticks: DataFrame, raw_events: DataFrame, raw_obs: DataFrame) -> DataFrame:
    """The daily quality of the three raw feeds; activity is re-sent only under the same event id."""
    out = None
    for table, raw, inserted, own in (("raw_crypto_prices", raw_ticks, "created_at", {"id", "created_at"}),
                                      ("raw_github_events", raw_events, "ingested_at", {"ingested_at"}),
                                      ("raw_weather_data", raw_obs, "created_at", {"id", "created_at"})):
        daily = daily_quality(raw, inserted, [name for name in raw.columns if name not in own])
        named = daily.select(F.lit(table).alias("table_name"), "*")
        out = named if out is None else out.unionByName(named)
    return out
