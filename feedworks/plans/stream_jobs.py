"""Streaming jobs run to completion over the data present now, each ``(spark, data_dir)``.

Each job streams its raw table(s) from ``data_dir`` with ``availableNow``
(process what is there, in one or more micro-batches, then stop), keeps its
checkpoint and outputs in a folder that its inputs and the report clock name, and
returns the durable result read back.  A job that was stopped, or is run again
after more data came, goes on from its checkpoint.  In production the same builders
run with a processing-time trigger against a broker or an append-only table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks import session as S
from feedworks.operators import ingest as I
from feedworks.plans.jobs import _as_of
from feedworks.sources import tables as T
from feedworks.sources import versions
from feedworks.streaming import ingest as SI
from feedworks.streaming import lake as SL
from feedworks.streaming import marts as SM
from feedworks.streaming import reports as SR
from feedworks.streaming.common import read_batches, run_available, table_stream


# Stored-row layouts of the ingest jobs (what an empty run returns).
RAW_SCHEMAS = {
    schemas.TICK_TOPIC: "partition int, offset bigint, type string, pair string, last decimal(20,8), "
                        "bid decimal(20,8), ask decimal(20,8), high decimal(20,8), low decimal(20,8), "
                        "volume decimal(20,8), timestamp timestamp_ntz, source string",
    schemas.ACTIVITY_TOPIC: "id string, event_type string, actor string, repo string, "
                            "created_at timestamp_ntz, timestamp timestamp_ntz, partition int, "
                            "offset bigint",
    schemas.WEATHER_TOPIC: "partition int, offset bigint, city string, temperature decimal(5,2), "
                           "humidity int, pressure int, weather string, description string, "
                           "wind_speed decimal(5,2), timestamp timestamp_ntz",
}


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table_stream(spark, T.table_path(data_dir, name), schemas.TABLES[name])


def _ingest(spark, data_dir, topic, existing=None):
    run = S.job_folder(spark, f"ingest_{topic}", data_dir, _as_of(spark))
    raw, rejects = f"{run}/raw", f"{run}/rejected"
    run_available(SI.start_ingest(spark, _stream(spark, data_dir, "feed_messages"), topic, raw,
                                  rejects, f"{run}/checkpoint", existing, available_now=True))
    stored = read_batches(spark, raw)
    if stored is None:  # no micro-batch ran: the topic had no messages at all
        return spark.createDataFrame([], RAW_SCHEMAS[topic])
    return stored


def ingest_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming decode, route and validate of tick messages into the raw table."""
    stored = _ingest(spark, data_dir, schemas.TICK_TOPIC)
    return stored.select("partition", "offset", *I.TICK_COLUMNS)


def ingest_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming validation of activity messages, each id stored once."""
    stored = _ingest(spark, data_dir, schemas.ACTIVITY_TOPIC, T.dev_events(spark, data_dir))
    return stored.select(*I.ACTIVITY_COLUMNS, "partition", "offset")


def ingest_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming validation of weather messages into the raw table."""
    stored = _ingest(spark, data_dir, schemas.WEATHER_TOPIC)
    return stored.select("partition", "offset", *I.WEATHER_COLUMNS)


def _to_lake(spark, data_dir, table, feed):
    run = S.job_folder(spark, f"stream_{feed}_to_lake", data_dir, _as_of(spark))
    staging, export = f"{run}/staging", f"{run}/export"
    run_available(SL.start_stream_to_lake(spark, _stream(spark, data_dir, table), feed, staging,
                                          export, f"{run}/checkpoint", available_now=True))
    return SL.final_export(spark, staging, export)


def stream_ticks_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming replication of raw ticks into durable lake staging."""
    return _to_lake(spark, data_dir, "ticks", "ticks")


def stream_activity_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming replication of raw activity into durable lake staging."""
    return _to_lake(spark, data_dir, "dev_events", "activity")


def _export(spark, run):
    return versions.read_latest(spark, f"{run}/export")


def stream_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour price summary kept current by a streaming aggregation."""
    run = S.job_folder(spark, "stream_price_summary", data_dir, _as_of(spark))
    run_available(SR.start_price_summary(_stream(spark, data_dir, "ticks"), _as_of(spark),
                                         f"{run}/export", f"{run}/checkpoint", available_now=True))
    return _export(spark, run)


def stream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feed freshness kept current by a streaming aggregation."""
    run = S.job_folder(spark, "stream_freshness", data_dir, _as_of(spark))
    streams = {t: _stream(spark, data_dir, t) for t in ("ticks", "dev_events", "weather_obs")}
    run_available(SR.start_freshness(streams, _as_of(spark), f"{run}/export",
                                     f"{run}/checkpoint", available_now=True))
    return _export(spark, run).orderBy("source")


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report kept current while raw data streams in."""
    run = S.job_folder(spark, "stream_quality_report", data_dir, _as_of(spark))
    streams = {t: _stream(spark, data_dir, t) for t in ("ticks", "dev_events", "weather_obs")}
    run_available(SR.start_quality_report(streams, _as_of(spark), f"{run}/copy", f"{run}/export",
                                          f"{run}/checkpoint", available_now=True))
    return _export(spark, run)


def stream_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour weather summary kept current while observations stream in."""
    run = S.job_folder(spark, "stream_weather_summary", data_dir, _as_of(spark))
    run_available(SR.start_weather_summary(_stream(spark, data_dir, "weather_obs"), _as_of(spark),
                                           f"{run}/copy", f"{run}/export", f"{run}/checkpoint",
                                           available_now=True))
    return _export(spark, run).orderBy(F.col("avg_temperature").desc_nulls_first(),
                                       F.col("city").asc_nulls_last())


def stream_top_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day top developers kept current while activity streams in."""
    run = S.job_folder(spark, "stream_top_developers", data_dir, _as_of(spark))
    run_available(SR.start_top_developers(_stream(spark, data_dir, "dev_events"), _as_of(spark),
                                          f"{run}/copy", f"{run}/export", f"{run}/checkpoint",
                                          available_now=True))
    return _export(spark, run).orderBy("rank")


def stream_weather_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming replication of raw weather into lake staging in its reduced layout."""
    return _to_lake(spark, data_dir, "weather_obs", "weather")


def _kept_current(spark, data_dir, update, name, table="ticks"):
    run = S.job_folder(spark, name, data_dir)
    run_available(SM.start_updates(_stream(spark, data_dir, table), update, f"{run}/tables", f"{run}/checkpoint",
                                   available_now=True))
    return f"{run}/tables"


def stream_hourly_market_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly market mart kept current while ticks stream in, late ones included."""
    return SM.hourly_mart(spark, _kept_current(spark, data_dir, SM.update_hourly_mart, "stream_hourly_market_analytics"))


def stream_stage_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged ticker model kept current while ticks stream in, late ones included."""
    return SM.staged_ticks(spark, _kept_current(spark, data_dir, SM.update_staged_ticks, "stream_stage_ticks"))


def stream_developer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developer activity mart kept current while events stream in, late ones included."""
    return SM.developer_mart(spark, _kept_current(spark, data_dir, SM.update_developer_activity, "stream_developer_activity",
                                                  "dev_events"))
