"""Reports kept current while raw data streams in, with the run's clock fixed.

Two patterns:

* Incremental state: the price summary and source freshness are streaming
  aggregations (one state row per coin or feed) in complete mode; each
  trigger overwrites the exported report with the full, current result.
* Durable copy and recompute: reports with distinct counts or modes keep a
  narrow copy of the rows inside their look-back window (the clock is fixed,
  so older rows can never count) and recompute the batch report over it.

Either way the final export equals the batch report at the same ``as_of``,
whatever the batch boundaries, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions import scalars as X
from feedworks.operators import activity as A
from feedworks.operators import quality as Q
from feedworks.operators import reports as P
from feedworks.operators import weather as W
from feedworks.sources import versions
from feedworks.streaming.common import read_batches, write_batch


def _writer(stream: DataFrame, each, checkpoint: str, name: str, available_now: bool, every: str,
            mode: str = "append"):
    w = (stream.writeStream.outputMode(mode).foreachBatch(each)
         .option("checkpointLocation", checkpoint).queryName(name))
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)


def _overwrite(df: DataFrame, path: str) -> None:
    """Make ``df`` the current export: a new version under ``path``, earlier ones kept."""
    versions.write_version(df, path)


def start_price_summary(ticks_stream: DataFrame, as_of: datetime, export_path: str,
                        checkpoint: str, hours: float = 24, available_now: bool = False,
                        every: str = "5 minutes"):
    """Streaming aggregation of the 24-hour per-coin price summary."""
    start = X.ts_literal(X.lookback_start(as_of, hours=hours))
    agg = (ticks_stream.filter(F.col("timestamp") > start)
           .groupBy(F.col("pair").alias("coin"))
           .agg(F.count(F.lit(1)).alias("data_points"), X.mean("last").alias("avg_price"),
                F.min("last").alias("min_price"), F.max("last").alias("max_price"),
                F.stddev_samp("last").alias("price_volatility")))

    def each(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, export_path)

    return _writer(agg, each, checkpoint, "price_summary", available_now, every, "complete")


def start_freshness(streams: dict[str, DataFrame], as_of: datetime, export_path: str,
                    checkpoint: str, hours: float = 1, available_now: bool = False,
                    every: str = "60 seconds", heartbeat: bool = True):
    """Streaming per-feed count and newest poll time of the last hour.

    Feeds without rows get their row (0, NULL) whenever the export is
    written.  A stream triggers a batch only when some input arrived, so a
    continuous run adds a heartbeat from Spark's built-in ``rate`` source
    (one row a second, dropped by the time filter): every trigger then
    rewrites the export, also while all three feeds are silent.
    """
    start = X.ts_literal(X.lookback_start(as_of, hours=hours))
    union = None
    for source, table in P.FEED_SOURCES:
        part = streams[table].select(F.lit(source).alias("source"), "timestamp")
        union = part if union is None else union.unionByName(part)
    if heartbeat and not available_now:
        spark = union.sparkSession
        beat = (spark.readStream.format("rate").option("rowsPerSecond", "1").load()
                .select(F.lit(None).cast("string").alias("source"),
                        F.lit(None).cast("timestamp_ntz").alias("timestamp")))
        union = union.unionByName(beat)
    agg = (union.filter(F.col("timestamp") > start).groupBy("source")
           .agg(F.count(F.lit(1)).alias("records_last_hour"),
                F.max("timestamp").alias("latest_record")))

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        silent = spark.createDataFrame([(s, 0, None) for s, _ in P.FEED_SOURCES], batch.schema)
        # A join may leave parts of the batch unread, and their state is then never saved.
        full = (batch.unionByName(silent).groupBy("source")
                .agg(F.sum("records_last_hour").alias("records_last_hour"),
                     F.max("latest_record").alias("latest_record")))
        _overwrite(full, export_path)

    return _writer(agg, each, checkpoint, "freshness", available_now, every, "complete")


def start_recompute(stream: DataFrame, copy_path: str, report: Callable[[DataFrame], DataFrame],
                    export_path: str, checkpoint: str, name: str, available_now: bool = False,
                    every: str = "5 minutes"):
    """Append each batch to a durable copy, then overwrite the export with ``report(copy)``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, copy_path, batch_id)
        stored = read_batches(batch.sparkSession, copy_path)
        _overwrite(report(stored.drop("batch_id")), export_path)

    return _writer(stream, each, checkpoint, name, available_now, every)


def start_weather_summary(obs_stream: DataFrame, as_of: datetime, copy_path: str,
                          export_path: str, checkpoint: str, hours: float = 24, **kw):
    start = X.ts_literal(X.lookback_start(as_of, hours=hours))
    window_rows = obs_stream.filter(F.col("timestamp") > start).select(
        "city", "temperature", "humidity", "pressure", "weather", "description", "timestamp")
    return start_recompute(window_rows, copy_path, lambda df: W.weather_summary(df, as_of, hours),
                           export_path, checkpoint, "weather_summary", **kw)


def start_top_developers(events_stream: DataFrame, as_of: datetime, copy_path: str,
                         export_path: str, checkpoint: str, days: int = 7, k: int = 100, **kw):
    start = X.ts_literal(X.lookback_start(as_of, days=days))
    window_rows = events_stream.filter(F.col("created_at") > start).select("actor", "repo",
                                                                           "created_at")
    return start_recompute(window_rows, copy_path, lambda df: A.top_developers(df, as_of, days, k),
                           export_path, checkpoint, "top_developers", **kw)


def start_quality_report(streams: dict[str, DataFrame], as_of: datetime, copy_path: str,
                         export_path: str, checkpoint: str, available_now: bool = False,
                         every: str = "15 minutes"):
    """Keep narrow copies (tick price/pair, event id, weather time) and recompute the checks."""
    narrow = (streams["ticks"].select(F.lit("ticks").alias("_src"), "last", "pair")
              .unionByName(streams["dev_events"].select(F.lit("dev_events").alias("_src"), "id"),
                           allowMissingColumns=True)
              .unionByName(streams["weather_obs"].select(F.lit("weather_obs").alias("_src"),
                                                         "timestamp"),
                           allowMissingColumns=True))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, copy_path, batch_id)
        stored = read_batches(batch.sparkSession, copy_path)

        def part(src):
            return stored.filter(F.col("_src") == src)

        report = Q.quality_report(part("ticks"), part("dev_events"), part("weather_obs"), as_of)
        _overwrite(report, export_path)

    w = (narrow.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
         .queryName("quality_report"))
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
