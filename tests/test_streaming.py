"""Streams equal batch: several micro-batches, a restart from the checkpoint, replays."""

import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators import ingest as I
from feedworks.operators import market as M
from feedworks.operators import weather as W
from feedworks.sources import lake as L
from feedworks.sources import messages as MSG
from feedworks.sources import tables as T
from feedworks.sources import versions
from feedworks.streaming import ingest as SI
from feedworks.streaming import lake as SL
from feedworks.streaming import reports as SR
from feedworks.streaming.common import read_batches, run_available, table_stream, write_batch
from tests.frames import assert_same_rows

AS_OF = datetime(2026, 11, 1)


def _split(src_dir, name, dest_dir, parts=3):
    """Copy a table as ``parts`` files; return a function adding file k to ``dest_dir/name.parquet``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)

    def add(k):
        pq.write_table(table.slice(k * step, step), os.path.join(folder, f"part-{k}.parquet"))
    return folder, add


def _run_twice(spark, scratch, src, name, build):
    """Stream files 0-1 (one per batch), stop, add file 2, restart from the checkpoint."""
    folder, add = _split(src, name, scratch)
    add(0)
    add(1)
    stream = table_stream(spark, folder, schemas.TABLES[name], max_files_per_trigger=1)
    run_available(build(stream))
    add(2)
    stream = table_stream(spark, folder, schemas.TABLES[name], max_files_per_trigger=1)
    run_available(build(stream))


def test_tick_ingest_stream_equals_batch_after_restart(spark, sf001, scratch):
    raw, rej, ck = f"{scratch}/raw", f"{scratch}/rej", f"{scratch}/ck"
    _run_twice(spark, scratch, sf001, "feed_messages",
               lambda s: SI.start_ingest(spark, s, "crypto_prices", raw, rej, ck, available_now=True))
    stored = read_batches(spark, raw)
    assert stored.select("batch_id").distinct().count() >= 2
    assert stored.select("id").distinct().count() == stored.count()
    batch = I.tick_messages(MSG.decode_topic(T.feed_messages(spark, sf001), "crypto_prices"))
    cols = ["partition", "offset", *I.TICK_COLUMNS]
    assert_same_rows(stored.select(*cols).collect(), I.accepted(batch).select(*cols).collect(), rel=0)
    rejected = read_batches(spark, rej).select("offset", "reason")
    assert_same_rows(rejected.collect(),
                     I.rejected(batch, "crypto_prices").select("offset", "reason").collect(), rel=0)


def test_replayed_batch_adds_nothing(spark, sf001, scratch):
    messages = T.feed_messages(spark, sf001)
    raw, rej = f"{scratch}/raw", f"{scratch}/rej"
    for _ in range(2):
        SI.ingest_batch(spark, messages, 0, "github_events", raw, rej, T.dev_events(spark, sf001))
    first = read_batches(spark, raw).count()
    SI.ingest_batch(spark, messages, 1, "github_events", raw, rej, T.dev_events(spark, sf001))
    stored = read_batches(spark, raw)
    assert stored.count() == first
    assert stored.filter("batch_id = 1").count() == 0


def test_activity_stream_keeps_first_write(spark, sf001, scratch):
    raw, rej, ck = f"{scratch}/raw", f"{scratch}/rej", f"{scratch}/ck"
    existing = T.dev_events(spark, sf001)
    _run_twice(spark, scratch, sf001, "feed_messages",
               lambda s: SI.start_ingest(spark, s, "github_events", raw, rej, ck, existing,
                                         available_now=True))
    stored = read_batches(spark, raw)
    batch = I.activity_messages(MSG.decode_topic(T.feed_messages(spark, sf001), "github_events"))
    expected = I.insert_if_absent(existing, I.accepted(batch), "id", ("partition", "offset"))
    cols = ["id", "partition", "offset", "event_type", "actor", "repo"]
    assert_same_rows(stored.select(*cols).collect(), expected.select(*cols).collect(), rel=0)


def test_price_summary_stream_equals_batch(spark, sf001, scratch):
    export, ck = f"{scratch}/export", f"{scratch}/ck"
    _run_twice(spark, scratch, sf001, "ticks",
               lambda s: SR.start_price_summary(s, AS_OF, export, ck, available_now=True))
    assert_same_rows(versions.read_latest(spark, export).collect(),
                     M.price_summary(T.ticks(spark, sf001), AS_OF).collect())


def test_weather_summary_stream_equals_batch(spark, odd, scratch):
    copy, export, ck = f"{scratch}/copy", f"{scratch}/export", f"{scratch}/ck"
    _run_twice(spark, scratch, odd, "weather_obs",
               lambda s: SR.start_weather_summary(s, AS_OF, copy, export, ck, available_now=True))
    assert_same_rows(versions.read_latest(spark, export).collect(),
                     W.weather_summary(T.weather_obs(spark, odd), AS_OF).collect())


def test_stream_to_lake_keeps_each_id_once(spark, sf001, scratch):
    staging, export, ck = f"{scratch}/staging", f"{scratch}/export", f"{scratch}/ck"
    _run_twice(spark, scratch, sf001, "ticks",
               lambda s: SL.start_stream_to_lake(spark, s, "ticks", staging, export, ck,
                                                 available_now=True))
    got = SL.final_export(spark, staging, export)
    assert_same_rows(got.collect(), L.lake_staging_ticks(T.ticks(spark, sf001)).collect(), rel=0)


@pytest.mark.parametrize("name", ["stream_freshness", "stream_quality_report", "stream_top_developers"])
def test_stream_jobs_equal_batch_jobs(spark, odd, name):
    from feedworks.plans import jobs, stream_jobs
    batch_name = {"stream_freshness": "source_freshness", "stream_quality_report": "quality_report",
                  "stream_top_developers": "top_developers"}[name]
    assert_same_rows(getattr(stream_jobs, name)(spark, odd).collect(),
                     getattr(jobs, batch_name)(spark, odd).collect())


def test_freshness_does_not_depend_on_how_tables_are_joined(spark, scratch):
    """Only one feed has rows, and no table counts as small enough to broadcast."""
    from feedworks.plans import stream_jobs
    for name in ("ticks", "dev_events", "weather_obs"):
        rows = spark.createDataFrame([], schemas.TABLES[name])
        if name == "weather_obs":
            late = {"id": F.lit(1), "timestamp": F.lit("2026-10-31 23:30:00")}
            rows = spark.range(1).select(*[late.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in rows.schema])
        rows.write.parquet(f"{scratch}/{name}.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = [tuple(r) for r in stream_jobs.stream_freshness(spark, scratch).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == [("crypto", 0, None), ("github", 0, None), ("weather", 1, datetime(2026, 10, 31, 23, 30))]


def test_dedup_within_horizon_keeps_first_per_id(spark, scratch):
    from feedworks.streaming.dedup import dedup_within_horizon
    folder = f"{scratch}/events"
    # Made-up events: id 1 arrives twice within the horizon.
    spark.createDataFrame([("1", "a", datetime(2026, 8, 3, 0)), ("1", "b", datetime(2026, 8, 3, 1)),
                           ("2", "c", datetime(2026, 8, 3, 2))],
                          "id string, actor string, created_at timestamp_ntz") \
        .coalesce(1).write.parquet(folder)
    stream = table_stream(spark, folder, spark.read.parquet(folder).schema)
    out = f"{scratch}/out"
    query = (dedup_within_horizon(stream).writeStream.format("parquet")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(out))
    query.awaitTermination(300)
    ids = sorted(r["id"] for r in spark.read.parquet(out).collect())
    assert ids == ["1", "2"]


def test_activity_ingest_keeps_event_time_and_stamps_insert_time(spark, sf001, scratch):
    raw, rej = f"{scratch}/raw", f"{scratch}/rej"
    messages = T.feed_messages(spark, sf001)
    SI.ingest_batch(spark, messages, 0, "github_events", raw, rej, T.dev_events(spark, sf001))
    stored = read_batches(spark, raw)
    assert stored.filter("created_at > timestamp '2026-11-02'").count() == 0
    assert stored.filter("ingested_at IS NULL").count() == 0


def test_freshness_heartbeat_reports_silent_feeds(spark, sf001, scratch):
    import time
    empty = {}
    for name in ("ticks", "dev_events", "weather_obs"):
        folder = f"{scratch}/{name}"
        os.makedirs(folder)
        empty[name] = table_stream(spark, folder, schemas.TABLES[name])
    export = f"{scratch}/export"
    query = SR.start_freshness(empty, AS_OF, export, f"{scratch}/ck", every="1 second").start()
    try:
        deadline = time.time() + 60
        while time.time() < deadline and not os.path.isdir(export):
            time.sleep(1)
        time.sleep(2)
    finally:
        query.stop()
    rows = sorted(tuple(r) for r in versions.read_latest(spark, export).collect())
    assert rows == [("crypto", 0, None), ("github", 0, None), ("weather", 0, None)]


def test_all_feeds_side_by_side(spark, sf001, scratch):
    folder, add = _split(sf001, "feed_messages", scratch, parts=1)
    add(0)
    stream = table_stream(spark, folder, schemas.FEED_MESSAGES)
    queries = SI.start_all_feeds(spark, stream, f"{scratch}/feeds", T.dev_events(spark, sf001),
                                 every="1 second")
    try:
        for q in queries.values():
            q.processAllAvailable()
    finally:
        for q in queries.values():
            q.stop()
    total = 0
    for topic in queries:
        total += read_batches(spark, f"{scratch}/feeds/{topic}/rejected").count()
    assert total == I.reject_feed_messages(T.feed_messages(spark, sf001)).count()
    ticks = read_batches(spark, f"{scratch}/feeds/crypto_prices/raw")
    assert ticks.count() == I.accepted(I.tick_messages(MSG.decode_topic(
        T.feed_messages(spark, sf001), "crypto_prices"))).count()


def test_copies_in_later_batches_are_not_stored_twice(spark, scratch):
    # Made-up messages: offset 2 is landed again in the second batch.
    def frame(rows):
        return spark.createDataFrame(
            [("weather_data", 0, o, datetime(2026, 8, 3), v) for o, v in rows],
            "topic string, partition int, offset bigint, timestamp timestamp_ntz, value string")
    good = ('{"city": "x", "temperature": 1, "humidity": 2, "pressure": 3, "weather": "Rain", '
            '"description": "rain", "wind_speed": 1, "timestamp": "2026-08-03T00:00:00"}')
    raw, rej = f"{scratch}/raw", f"{scratch}/rej"
    SI.ingest_batch(spark, frame([(1, good), (2, good), (3, "{bad")]), 0, "weather_data", raw, rej)
    SI.ingest_batch(spark, frame([(2, good), (3, "{bad"), (4, good)]), 1, "weather_data", raw, rej)
    stored = sorted(r["offset"] for r in read_batches(spark, raw).collect())
    rejected = sorted(r["offset"] for r in read_batches(spark, rej).collect())
    assert stored == [1, 2, 4] and rejected == [3]


def test_an_interrupted_write_is_not_counted(spark, scratch):
    path, rows = f"{scratch}/rows", spark.range(10)
    assert read_batches(spark, path) is None
    write_batch(rows, path, 0)
    # The second batch loses its writer after the files are in place but before the write is marked complete.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/batch_id=1/attempt=lost")
    assert read_batches(spark, path).count() == 10
    for _ in range(2):
        write_batch(rows, path, 1)
    assert read_batches(spark, path).count() == 20
    assert read_batches(spark, f"file://{path}", before=1).count() == 10
