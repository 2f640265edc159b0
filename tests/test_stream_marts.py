"""Marts kept current by a stream equal the batch jobs, for any order of arrival and after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators import activity as A
from feedworks.operators import market as M
from feedworks.streaming import marts as SM
from feedworks.streaming.common import run_available, table_stream
from feedworks.streaming.units import UnitStore
from tests.frames import assert_same_rows

CASES = {"hourly": ("ticks", SM.update_hourly_mart, SM.hourly_mart, lambda t: M.hourly_market_analytics(M.hourly_prices(t))),
         "staged": ("ticks", SM.update_staged_ticks, SM.staged_ticks, M.stage_ticks),
         "developers": ("dev_events", SM.update_developer_activity, SM.developer_mart, A.developer_activity)}


@pytest.mark.parametrize("case", CASES)
def test_result_does_not_depend_on_order_batches_or_restarts(spark, data_root, scratch, case):
    table, update, read, batch_job = CASES[case]
    rows = spark.read.schema(schemas.TABLES[table]).parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet"))
    parts = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(3))).persist()

    def arrive(part):
        parts.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")

    def run():
        stream = table_stream(spark, f"{scratch}/{table}", schemas.TABLES[table], max_files_per_trigger=1)
        run_available(SM.start_updates(stream, update, f"{scratch}/out", f"{scratch}/checkpoint", available_now=True))

    arrive(0)
    arrive(1)
    run()
    arrive(2)
    run()
    assert_same_rows(read(spark, f"{scratch}/out").collect(), batch_job(rows).select(read(spark, f"{scratch}/out").columns).collect())
    update(spark, rows, 1, f"{scratch}/out")  # a batch that was stored before changes nothing
    assert read(spark, f"{scratch}/out").count() == batch_job(rows).count()


def test_late_tick_rewrites_only_the_days_it_changes(spark, scratch):
    row = "SELECT CAST({0} AS BIGINT) id, 'ticker' type, 'a' pair, 5.0BD last, 4.0BD bid, 6.0BD ask, 7.0BD high, 3.0BD low, " \
          "{0}.0BD volume, TIMESTAMP_NTZ '{1} 10:00:00' timestamp, 's' source, TIMESTAMP_NTZ '{1} 10:00:00' created_at"
    days = [f"2026-08-{d:02}" for d in range(1, 10)]
    ticks = [spark.sql(row.format(i, day)) for i, day in enumerate(days)]
    first = ticks[0]
    for more in ticks[1:]:
        first = first.union(more)
    SM.update_hourly_mart(spark, first, 0, scratch)
    before = SM.UnitStore(spark, scratch).folders
    SM.update_hourly_mart(spark, ticks[3].withColumn("last", F.lit(9).cast("decimal(20,8)")), 1, scratch)
    after = SM.UnitStore(spark, scratch).folders
    assert {key for key in after if after[key] != before[key]} == {("hours", days[3]), ("mart", days[3]), ("mart", days[4])}
    changed = {str(r["hour"])[:10]: r for r in SM.hourly_mart(spark, scratch).collect()}
    assert changed[days[3]]["avg_price"] == changed[days[4]]["prev_hour_price"] == 7


def test_units_are_written_by_more_tasks_as_they_grow(spark, scratch):
    units = [f"u{i}" for i in range(40)]
    rows = spark.createDataFrame([(i, unit) for i, unit in enumerate(units)], "id long, unit string")
    store = UnitStore(spark, scratch)
    store.publish(0, {"some": (rows, units)})
    files = store.read("some", "id long").select("id", F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1).alias("task")).collect()
    assert sorted(r["id"] for r in files) == list(range(40))
    assert len({r["task"] for r in files}) > 15
