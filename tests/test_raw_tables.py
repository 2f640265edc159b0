"""Messages reach the raw tables once and show in the staging views and marts; views follow their tables."""

import os

import pytest
from pyspark.sql import functions as F

from feedworks.operators import market as M
from feedworks.plans import jobs, raw_tables, serving, stream_jobs
from tests.frames import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(data_root, request):
    return os.path.join(data_root, request.param)


def test_ingest_to_marts(spark, data):
    rows = raw_tables.ingest_to_marts(spark, data).collect()
    accepted = stream_jobs.ingest_tick_stream(spark, data)
    stored = spark.read.parquet(f"{data}/ticks.parquet")
    ticks = stored.drop("created_at", "id").unionByName(accepted.drop("partition", "offset"))
    assert sum(r["records"] for r in rows if r["mart"] == "crypto_analytics") == ticks.filter("type = 'ticker'").count()
    assert_same_rows(spark.table("marts.crypto_analytics").collect(),
                     M.hourly_market_analytics(M.hourly_prices(ticks.withColumn("id", F.lit(0)))).collect())
    new_ids = stream_jobs.ingest_activity_stream(spark, data).count()
    assert spark.table("raw.dev_events").count() == spark.read.parquet(f"{data}/dev_events.parquet").count() + new_ids
    quarantine = spark.table("raw.rejected_messages")
    refused = jobs.reject_feed_messages(spark, data).filter("topic != 'weather_data'")
    assert quarantine.count() == refused.count()
    size = spark.table("raw.ticks").count()
    assert_same_rows(raw_tables.ingest_to_marts(spark, data).collect(), rows)
    assert spark.table("raw.ticks").count() == size


def test_staging_views_show_new_rows_at_once(spark, data, scratch):
    # Rows are added under another path, so that other tests do not see them.
    os.symlink(data, f"{scratch}/tables")
    data = f"{scratch}/tables"
    added = raw_tables.open_raw_tables(spark, data)
    assert_same_rows(spark.table("public.stg_crypto_prices").collect(), M.stage_ticks(spark.table("raw.ticks")).collect())
    before = spark.table("public.stg_crypto_prices").count()
    spark.table("raw.ticks").filter("type = 'ticker'").limit(1).withColumn("id", F.lit(-1).cast("long")).write.mode("append").parquet(added["ticks"])
    assert spark.table("public.stg_crypto_prices").filter("id = -1").count() == 1
    assert spark.table("public.stg_crypto_prices").count() == before + 1


def test_refreshed_marts_leave_both_staging_views(spark, data):
    serving.refresh_marts(spark, data)
    assert_same_rows(spark.table("public.stg_crypto_prices").collect(), jobs.stage_ticks(spark, data).collect())
    assert_same_rows(spark.table("public.stg_github_events").collect(), jobs.stage_activity(spark, data).collect())


@pytest.mark.parametrize("block", [None, 2])
def test_vwap_keeps_small_prices_and_volumes(spark, block):
    ticks = spark.sql("SELECT id, 'ticker' type, 'a' pair, CAST(0.00012345 AS DECIMAL(20,8)) last, "
                      "CAST(0.000001 AS DECIMAL(20,8)) volume, timestamp_ntz '2026-08-01 00:00:00' + make_dt_interval(0, id) timestamp "
                      "FROM range(5)")
    assert [r["vwap"] for r in M.running_vwap(ticks, target_rows=block).collect()] == pytest.approx([0.00012345] * 5, rel=1e-12)
