"""One function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet`` (ticks, old_ticks,
dev_events, weather_obs, feed_messages, api_responses).  The report clock is
``feedworks.asOf`` from the session, else :data:`feedworks.session.DEFAULT_AS_OF`.
Jobs with side effects (exports, snapshots, catalog tables) write under the
session's shared work folder (:func:`feedworks.session.work_root`) and return
what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import session as S
from feedworks.plans import outputs as O
from feedworks.operators import activity as A
from feedworks.operators import ingest as I
from feedworks.operators import market as M
from feedworks.operators import quality as Q
from feedworks.operators import replication as R
from feedworks.operators import reports as P
from feedworks.operators import weather as W
from feedworks.sources import lake as L
from feedworks.sources import messages as MSG
from feedworks.sources import responses as RESP
from feedworks.sources import tables as T

# First poll of a cursor-replication replay, unless ``feedworks.replayStart`` is set.
REPLAY_START = "2026-08-03 00:00:00"
# Pairs the price-summary rule suite expects to see.
CONFIGURED_PAIRS = ("zel_jpy", "qor_jpy", "vant_jpy", "mibo_jpy")


def _as_of(spark: SparkSession) -> datetime:
    return S.resolve_as_of(spark)


def _raw(spark, data_dir):
    return {name: T.read_table(spark, data_dir, name)
            for name in ("ticks", "dev_events", "weather_obs")}


def _daily(spark, data_dir, days=30, with_ma=False):
    """The daily summary; the moving-average share is only computed when a job reads it."""
    return M.daily_price_summary(T.ticks(spark, data_dir), _as_of(spark), days, with_ma=with_ma)


def _view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL in this session under its published name."""
    df.createOrReplaceTempView(name)
    return df


def _activity_mart(spark, data_dir):
    return A.developer_activity(A.stage_activity(T.dev_events(spark, data_dir)))


# ------------------------------------------------------------ market


def stage_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ticker model, also registered as the temporary view ``stg_crypto_prices``."""
    df = M.stage_ticks(T.ticks(spark, data_dir))
    df.createOrReplaceTempView("stg_crypto_prices")
    return df


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """20/50-tick moving averages per pair, skew-robust blocked windows."""
    return M.moving_averages(T.ticks(spark, data_dir))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily running volume-weighted price per pair."""
    return M.running_vwap(T.ticks(spark, data_dir))


def hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price, quote and volume rollup per pair."""
    return M.hourly_prices(T.ticks(spark, data_dir))


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup of hourly rows, each hour weighted equally."""
    return M.daily_rollup(M.hourly_prices(T.ticks(spark, data_dir)))


def hourly_market_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly market mart with previous-hour changes, the day's rollup and labels."""
    return M.hourly_market_analytics(M.hourly_prices(T.ticks(spark, data_dir)))


def tick_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading signal per staged ticker row, compared exactly in decimal."""
    return M.tick_signals(T.ticks(spark, data_dir))


def latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five newest raw ticks."""
    return M.latest_ticks(T.ticks(spark, data_dir), 5)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest staged price per coin with moving averages."""
    return M.latest_prices(T.ticks(spark, data_dir))


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour coin summary, exported as Parquet with its headline (number of coins)."""
    report = O.export_report(spark, M.price_summary(T.ticks(spark, data_dir), _as_of(spark), 24),
                             "crypto_price_summary")
    O.write_headlines(spark, "crypto_price_summary",
                      report.agg(F.count(F.lit(1)).alias("num_coins")))
    return report


def daily_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving summary table's rows (catalog table: :func:`serving.publish_views`)."""
    return _view(_daily(spark, data_dir, 30, with_ma=True), "crypto_summary")


def coin_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-coin mean daily volatility and mean daily price."""
    return M.coin_baseline(_daily(spark, data_dir, 30))


def market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest price against the 30-day baseline with a signal."""
    ticks = T.ticks(spark, data_dir)
    return _view(M.market_dashboard(ticks, M.daily_price_summary(ticks, _as_of(spark), 30,
                                                                 with_ma=False)),
                 "crypto_dashboard")


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly percent change of daily means, last 90 days."""
    daily_all = M.daily_price_summary(T.ticks(spark, data_dir), None, None, with_ma=False)
    return _view(M.price_trends(daily_all, _as_of(spark), 90), "crypto_trends")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward daily returns over the recent window."""
    return M.daily_returns(_daily(spark, data_dir, 30), _as_of(spark), 30)


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised mean/deviation of daily returns per coin."""
    return M.sharpe_ratio(M.daily_returns(_daily(spark, data_dir, 30), _as_of(spark), 30))


def volatility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile days per coin in a date range, most volatile first."""
    return M.volatility_report(_daily(spark, data_dir, 30), _as_of(spark))


def backtest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How prices had moved a day after each trading signal, over all history."""
    return M.backtest_signals(M.tick_signals(T.ticks(spark, data_dir)), 24)


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the daily returns of every two coins moved together, over all history."""
    return M.return_correlations(M.daily_price_summary(T.ticks(spark, data_dir), None, None, with_ma=False))


# ------------------------------------------------------------ activity and weather


def stage_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged activity with owner and repository name."""
    df = A.stage_activity(T.dev_events(spark, data_dir))
    df.createOrReplaceTempView("stg_github_events")
    return df


def developer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-developer activity mart."""
    return _activity_mart(spark, data_dir)


def top_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly top-100 developers, exported with its headline (row count, most active)."""
    report = O.export_report(spark, A.top_developers(T.dev_events(spark, data_dir), _as_of(spark),
                                                     7, 100), "developer_insights")
    O.write_headlines(spark, "developer_insights", report.agg(
        F.count(F.lit(1)).alias("top_developers"),
        F.coalesce(F.max(F.when(F.col("rank") == 1, F.col("actor"))), F.lit("N/A"))
        .alias("most_active")))
    return report


def repository_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, contributors and leading contributor per repository."""
    return A.repository_insights(A.stage_activity(T.dev_events(spark, data_dir)))


def activity_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, active and new developers, with the change against the week before."""
    return A.activity_trends(T.dev_events(spark, data_dir))


def weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather per city with the change against the week before."""
    return W.weather_trends(T.weather_obs(spark, data_dir))


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour city weather summary, exported as Parquet (warmest first)."""
    report = O.export_report(spark, W.weather_summary(T.weather_obs(spark, data_dir),
                                                      _as_of(spark), 24), "weather_analytics")
    return report.orderBy(F.col("avg_temperature").desc_nulls_first(), F.col("city").asc_nulls_last())


# ------------------------------------------------------------ reports


def report_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline row over the three scheduled reports."""
    as_of = _as_of(spark)
    return P.report_headlines(M.price_summary(T.ticks(spark, data_dir), as_of),
                              A.top_developers(T.dev_events(spark, data_dir), as_of),
                              W.weather_summary(T.weather_obs(spark, data_dir), as_of))


def scheduled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run: export the three reports, record the quality checks, return one row of figures."""
    headlines = P.report_headlines(price_summary(spark, data_dir), top_developers(spark, data_dir),
                                   weather_summary(spark, data_dir))
    checks = {"crypto_nulls": "bigint", "github_duplicates": "bigint", "weather_freshness": "double"}
    values = quality_report(spark, data_dir).agg(
        *[F.max(F.when(F.col("metric_name") == name, F.col("metric_value"))).cast(kind).alias(name)
          for name, kind in checks.items()])
    both = headlines.unionByName(values, allowMissingColumns=True)
    return both.agg(*[F.max(name).alias(name) for name in both.columns])


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than 6 hours per pair, per city and in the activity feed."""
    return P.feed_outages(_raw(spark, data_dir), _as_of(spark))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health rows for the market and activity summaries."""
    return _view(P.feed_health(_daily(spark, data_dir), _activity_mart(spark, data_dir),
                               _as_of(spark)), "pipeline_health")


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three executive KPI rows as text."""
    return _view(P.kpi_dashboard(_daily(spark, data_dir), _activity_mart(spark, data_dir),
                                 _as_of(spark)), "kpi_dashboard")


def approx_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI counts with sketch-based distinct counts."""
    return P.approx_kpi_dashboard(M.daily_price_summary(T.ticks(spark, data_dir), _as_of(spark),
                                                        30, with_ma=False),
                                  _activity_mart(spark, data_dir), _as_of(spark))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-hour rows and newest poll time per feed."""
    return P.source_freshness(_raw(spark, data_dir), _as_of(spark), 1)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table row count and newest poll time, written as the lake's summary table."""
    summary = O.replace_table(spark, P.table_summary(_raw(spark, data_dir), _as_of(spark)),
                              "data_summary")
    return summary.orderBy("table_name")


# ------------------------------------------------------------ quality


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticks missing price or pair."""
    return Q.null_rows(T.ticks(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus event ids in stored and landed activity."""
    landed = RESP.flatten_activity_responses(T.api_responses(spark, data_dir))
    return Q.duplicate_count(T.dev_events(spark, data_dir), landed)


def staleness_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since the newest weather observation."""
    return Q.staleness_hours(T.weather_obs(spark, data_dir), _as_of(spark))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three checks; the rows are appended to the quality metrics table, never failing."""
    raw = _raw(spark, data_dir)
    rows = Q.quality_report(raw["ticks"], raw["dev_events"], raw["weather_obs"], _as_of(spark))
    O.append_rows(spark, rows, "data_quality_metrics")
    return rows


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored, incomplete, re-sent, late and stamped ahead, per raw feed and day."""
    raw = _raw(spark, data_dir)
    return Q.quality_history(raw["ticks"], raw["dev_events"], raw["weather_obs"])


def validate_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule suite over the 24-hour price summary."""
    summary = M.price_summary(T.ticks(spark, data_dir), _as_of(spark))
    return Q.validate_expectations(summary, CONFIGURED_PAIRS)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ticks missing pair or price."""
    staged = M.quote_metrics(M.ticker_rows(T.ticks(spark, data_dir)))
    return Q.not_null_failures(staged, ("pair", "price"))


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed activity ids seen more than once."""
    return Q.unique_failures(RESP.flatten_activity_responses(T.api_responses(spark, data_dir)))


# ------------------------------------------------------------ ingest (batch forms)


def reject_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused messages with their reason, written as the quarantine table."""
    return O.replace_table(spark, I.reject_feed_messages(T.feed_messages(spark, data_dir)),
                           "rejected_messages")


def _to_topic(spark, rows, topic, fields):
    """Publish the rows as JSON messages on ``topic`` and return the rows."""
    written = O.replace_table(spark, rows, f"landed_{topic}")
    O.publish_to_topic(spark, O.as_messages(written, fields), topic)
    return written


def normalize_ticker_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat ticker messages from landed ticker responses."""
    rows = RESP.normalize_ticker_responses(T.api_responses(spark, data_dir))
    return _to_topic(spark, rows, "crypto_prices", I.TICK_COLUMNS)


def flatten_activity_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One event row per element of landed activity responses."""
    rows = RESP.flatten_activity_responses(T.api_responses(spark, data_dir))
    return _to_topic(spark, rows, "github_events",
                     ("id", "type", "actor", "repo", "created_at", "timestamp"))


def flatten_weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per good landed weather response."""
    rows = RESP.flatten_weather_responses(T.api_responses(spark, data_dir))
    return _to_topic(spark, rows, "weather_data", I.WEATHER_COLUMNS)


def insert_new_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of landed responses whose id the stored activity lacks; the first of each id counts.

    They are appended, with an insert time, to a backfill table that extends the stored
    activity under ``data_dir``. A re-run returns the same rows and appends nothing.
    """
    events = RESP.flatten_activity_responses(T.api_responses(spark, data_dir))
    columns = ["id", "event_type", "actor", "repo", "created_at", "timestamp", "response_id",
               "position"]
    table = f"backfilled_activity/{O.key_of(data_dir)}"
    fresh = (I.insert_if_absent(T.dev_events(spark, data_dir).select("id"), events, "id", ("response_id", "position"))
             .withColumnRenamed("type", "event_type").select(*columns))
    previous = O.read_table_or_none(spark, table)
    added = fresh if previous is None else I.insert_if_absent(previous.select("id"), fresh, "id", ("response_id", "position"))
    O.append_rows(spark, added.select(*columns).withColumn("ingested_at", F.current_timestamp().cast("timestamp_ntz")), table)
    return fresh


def publish_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows as JSON messages, written to each topic's text sink."""
    raw = _raw(spark, data_dir)
    messages = O.replace_table(spark, MSG.publish_feed_messages(raw["ticks"], raw["dev_events"],
                                                                raw["weather_obs"]),
                               "published_messages")
    for topic in ("crypto_prices", "github_events", "weather_data"):
        O.publish_to_topic(spark, messages.filter(F.col("topic") == topic), topic)
    return messages


# ------------------------------------------------------------ lake


def lake_staging_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ticks in the lake staging layout."""
    return L.lake_staging_ticks(T.ticks(spark, data_dir))


def lake_staging_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity in the lake staging layout."""
    return L.lake_staging_activity(T.dev_events(spark, data_dir))


def lake_staging_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw weather in the reduced lake staging layout."""
    return L.lake_staging_weather(T.weather_obs(spark, data_dir))


def _snapshot(spark, data_dir, table, feed):
    path = S.job_folder(spark, f"snapshot_{feed}", data_dir)
    raw = T.read_table(spark, data_dir, table)
    rows = L.snapshot_to_lake(raw, feed, path)
    O.write_headlines(spark, f"snapshot_{feed}", spark.createDataFrame([(feed, rows)], "feed string, rows_written long"))
    current = L.read_snapshot(spark, path)
    return raw.select(*L.SNAPSHOT_COLUMNS[feed]) if current is None else current


def snapshot_ticks_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lake snapshot of raw ticks with its row count."""
    return _snapshot(spark, data_dir, "ticks", "ticks")


def snapshot_activity_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lake snapshot of raw activity."""
    return _snapshot(spark, data_dir, "dev_events", "activity")


def snapshot_weather_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered lake snapshot of raw weather in its reduced layout."""
    return _snapshot(spark, data_dir, "weather_obs", "weather")


def incremental_extract_ticks(spark: SparkSession, data_dir: str, cursor: str | None = None) -> DataFrame:
    """Ticks newer than the cursor: the given one, else the last run's, else 5 minutes before as_of."""
    start = (datetime.fromisoformat(cursor) if cursor
             else O.load_cursor(spark, "crypto_prices") or _as_of(spark) - timedelta(minutes=5))
    rows, new_cursor = R.incremental_extract(T.ticks(spark, data_dir), start)
    O.save_cursor(spark, "crypto_prices", new_cursor)
    return rows


def replicate_by_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form replay of the 10-second cursor replication over the span."""
    start = datetime.fromisoformat(spark.conf.get("feedworks.replayStart", REPLAY_START))
    return R.replicate_by_cursor(T.ticks(spark, data_dir), start, _as_of(spark), 10)


def migrate_tick_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier tick layout rewritten into the current one, combined at a new location."""
    path = f"{S.run_folder(spark, 'migrate_tick_layout')}/ticks"
    return L.write_migrated(spark, T.old_ticks(spark, data_dir), T.ticks(spark, data_dir), path)


def repair_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick history of both layouts at a new location, stamped in UTC, each re-sent tick kept once."""
    path = f"{S.run_folder(spark, 'repair_tick_history')}/ticks"
    history = L.migrate_tick_layout(T.old_ticks(spark, data_dir), T.ticks(spark, data_dir))
    L.repair_tick_history(history).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ serving


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild of the two mart tables with atomic location swaps."""
    from feedworks.plans import serving
    return serving.refresh_marts(spark, data_dir)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging models, summary table, reports and SQL functions published in the catalog."""
    from feedworks.plans import serving
    return serving.publish_views(spark, data_dir)


def ingest_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New tick and activity messages stored beside the raw rows, and both marts rebuilt over all of them."""
    from feedworks.plans import raw_tables
    return raw_tables.ingest_to_marts(spark, data_dir)


def compare_sharpe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpe ratio of each coin over 7, 14 and 30 days, through the published SQL function."""
    from feedworks.plans import serving
    return serving.compare_sharpe_ratios(spark, data_dir)
