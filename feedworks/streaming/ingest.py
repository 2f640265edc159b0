"""Streaming ingest of the three message topics into raw tables plus a quarantine.

Per micro-batch: decode and validate once (cached), append accepted rows with
an insert time and an id derived from ``(partition, offset)``, and write the
rejected messages with their reason.  Activity additionally keeps each event
id once: ids already stored (in the existing table or in earlier batches)
are dropped and, within the batch, the lowest ``(partition, offset)`` wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators import ingest as I
from feedworks.operators.joins import BROADCAST_ROW_LIMIT
from feedworks.sources import messages as M
from feedworks.streaming.common import read_batches, write_batch

# Column holding the insert time in each feed's raw table.
INSERT_TIME = {schemas.TICK_TOPIC: "created_at", schemas.WEATHER_TOPIC: "created_at",
               schemas.ACTIVITY_TOPIC: "ingested_at"}

# ``offset`` takes the low 40 bits of the id and ``partition`` the bits above.
OFFSET_BITS = 40


def message_id(partition: str = "partition", offset: str = "offset"):
    """A unique, replay-stable row id from the message's broker coordinates."""
    return F.shiftleft(F.col(partition).cast("bigint"), OFFSET_BITS) + F.col(offset)


def drop_stored_messages(spark: SparkSession, batch: DataFrame, batch_id: int,
                         paths: list[str]) -> DataFrame:
    """Remove messages whose ``(partition, offset)`` an earlier batch already stored.

    Only matters when a landed topic holds copies of one message in
    different batches.  Offsets grow, so the stored keys are read for the
    batch's offset range only, a filter Parquet row-group statistics turn
    into skipped data; the batch's keys, when few, are broadcast into a
    semi-join so the stored keys are scanned but not shuffled.
    """
    bounds = batch.agg(F.min("offset"), F.max("offset")).first()
    if bounds[0] is None:
        return batch
    stored = None
    for path in paths:
        part = read_batches(spark, path, before=batch_id)
        if part is not None:
            part = part.filter(F.col("offset").between(bounds[0], bounds[1])) \
                .select("partition", "offset")
            stored = part if stored is None else stored.unionByName(part)
    if stored is None:
        return batch
    keys = ["partition", "offset"]
    batch_keys = batch.select(*keys).distinct()
    if batch_keys.count() <= BROADCAST_ROW_LIMIT:
        seen = stored.join(F.broadcast(batch_keys), keys, "left_semi").distinct()
        return batch.join(F.broadcast(seen), keys, "left_anti")
    return batch.join(stored, keys, "left_anti")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, topic: str, raw_path: str,
                 reject_path: str, existing: DataFrame | None = None,
                 skip_stored: bool = True) -> None:
    """Validate one micro-batch of ``topic`` and write accepted and rejected rows.

    ``skip_stored`` drops messages an earlier batch already stored (landed
    copies); a broker source, which never re-delivers a committed offset,
    can turn it off.
    """
    if "topic" in batch.columns:
        batch = batch.filter(F.col("topic") == topic)
    if skip_stored:
        batch = drop_stored_messages(spark, batch, batch_id, [raw_path, reject_path])
    validated = I.VALIDATORS[topic](M.decode_topic(batch, topic)).persist()
    try:
        good = I.accepted(validated)
        if topic == schemas.ACTIVITY_TOPIC:
            stored = read_batches(spark, raw_path, before=batch_id)
            known = [d.select("id") for d in (existing, stored) if d is not None]
            keys = known[0] if known else None
            for k in known[1:]:
                keys = keys.unionByName(k)
            if keys is None:
                keys = spark.createDataFrame([], "id string")
            good = I.insert_if_absent(keys, good, "id", ("partition", "offset"))
        else:
            good = good.withColumn("id", message_id())
        good = good.withColumn(INSERT_TIME[topic], F.current_timestamp().cast("timestamp_ntz"))
        write_batch(good, raw_path, batch_id)
        write_batch(I.rejected(validated, topic), reject_path, batch_id)
    finally:
        validated.unpersist()


def start_ingest(spark: SparkSession, messages: DataFrame, topic: str, raw_path: str,
                 reject_path: str, checkpoint: str, existing: DataFrame | None = None,
                 available_now: bool = False, every: str = "10 seconds"):
    """Build the streaming query writer for one topic (call ``.start()`` on it)."""
    stream = messages.filter(F.col("topic") == topic) if "topic" in messages.columns else messages

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, topic, raw_path, reject_path, existing)

    writer = (stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
              .queryName(f"ingest_{topic}"))
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


def start_all_feeds(spark: SparkSession, messages: DataFrame, root: str,
                    stored_activity: DataFrame | None = None, every: str = "10 seconds"):
    """Start the three feeds' ingest side by side, one checkpointed query per topic.

    Each topic writes ``<root>/<topic>/raw`` and ``<root>/<topic>/rejected``
    and keeps its offsets in ``<root>/<topic>/checkpoint``, so one feed's
    failure or restart never holds back the others.  Returns the started
    queries by topic.
    """
    started = {}
    for topic in (schemas.TICK_TOPIC, schemas.ACTIVITY_TOPIC, schemas.WEATHER_TOPIC):
        existing = stored_activity if topic == schemas.ACTIVITY_TOPIC else None
        started[topic] = start_ingest(spark, messages, topic, f"{root}/{topic}/raw",
                                      f"{root}/{topic}/rejected", f"{root}/{topic}/checkpoint",
                                      existing, every=every).start()
    return started
