"""Streaming de-duplication of event ids.

The exact form (every id stored once for all time) is the anti-join done per
micro-batch in :mod:`feedworks.streaming.ingest`.  When a bounded horizon is
acceptable, Spark's state store does it instead: ids are remembered until the
watermark passes them, and events later than the watermark are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_within_horizon(events: DataFrame, key: str = "id", event_time: str = "created_at",
                         horizon: str = "36 hours") -> DataFrame:
    """Keep the first event per ``key`` among events within ``horizon`` of each other.

    Watermarks need a zoned timestamp, so the NTZ event time is carried in a
    helper column of session-zone type.
    """
    marked = events.withColumn("_event_ts", F.col(event_time).cast("timestamp"))
    return (marked.withWatermark("_event_ts", horizon)
            .dropDuplicatesWithinWatermark([key]).drop("_event_ts"))
