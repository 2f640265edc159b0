"""Streaming replication of raw tables into durable lake staging with a periodic export."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from feedworks.sources import lake as L
from feedworks.sources import versions
from feedworks.streaming.common import read_batches, write_batch


class ExportClock:
    """Decides when to refresh the Parquet export: the first batch, then every ``seconds``."""

    def __init__(self, seconds: float = 300.0):
        self.seconds = seconds
        self.last: float | None = None

    def due(self) -> bool:
        now = time.monotonic()
        if self.last is None or now - self.last >= self.seconds:
            self.last = now
            return True
        return False


def start_stream_to_lake(spark: SparkSession, raw_stream: DataFrame, feed: str, staging_path: str,
                         export_path: str, checkpoint: str, export_every_seconds: float = 300.0,
                         available_now: bool = False, every: str = "10 seconds"):
    """Append each batch of new raw rows to lake staging; refresh the export on schedule.

    Each export refresh adds a new version under ``export_path`` (see
    :mod:`feedworks.sources.versions`).

    Rows follow the stream's offsets rather than a timestamp cursor, so late
    rows are replicated too.  Ids are made unique within a batch; the
    checkpointed source hands every file to exactly one batch, and a replayed
    batch adds nothing.
    """
    staging = L.STAGING[feed]
    clock = ExportClock(export_every_seconds)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(staging(batch).dropDuplicates(["id"]), staging_path, batch_id)
        if clock.due():
            stored = read_batches(spark, staging_path)
            if stored is not None:
                versions.write_version(stored.drop("batch_id"), export_path)

    writer = (raw_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
              .queryName(f"lake_{feed}"))
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


def final_export(spark: SparkSession, staging_path: str, export_path: str) -> DataFrame:
    """Refresh the export once more (e.g. when a run ends) and return it."""
    stored = read_batches(spark, staging_path)
    return spark.read.parquet(versions.write_version(stored.drop("batch_id"), export_path))
