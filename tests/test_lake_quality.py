"""Lake copies, quality checks and reports on empty, dirty and edge-case inputs."""

import os
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators import activity as A
from feedworks.operators import quality as Q
from feedworks.operators import replication as R
from feedworks.operators import reports as P
from feedworks.sources import lake as L
from feedworks.sources import tables as T
from feedworks.sources import versions

AS_OF = datetime(2026, 11, 1)


def test_snapshot_orders_files_and_keeps_old_copy_on_empty_input(spark, sf001, scratch):
    path = f"{scratch}/snap"
    ticks = T.ticks(spark, sf001)
    assert L.snapshot_to_lake(ticks, "ticks", path, files=4) == ticks.count()
    current = versions.latest(spark, path)
    files = sorted(f for f in os.listdir(current) if f.endswith(".parquet"))
    stamps = []
    for f in files:
        stamps += pq.read_table(os.path.join(current, f)).column("timestamp").to_pylist()
    present = [s for s in stamps if s is not None]
    assert present == sorted(present)
    assert all(s is None for s in stamps[len(present):])
    assert L.snapshot_to_lake(ticks.limit(0), "ticks", path) == 0
    assert versions.latest(spark, path) == current
    assert L.read_snapshot(spark, path).count() == ticks.count()
    assert L.read_snapshot(spark, path).schema == ticks.drop("created_at").schema
    assert L.snapshot_to_lake(ticks.limit(10), "ticks", path) == 10
    assert L.read_snapshot(spark, path).count() == 10
    assert len(os.listdir(path)) == 2  # the earlier snapshot is kept, not deleted


def test_incremental_extract_excludes_cursor_and_keeps_cursor_when_empty(spark):
    rows = [(1, "ticker", "a", datetime(2026, 1, 1, 12)), (2, "ticker", "a", datetime(2026, 1, 1, 13)),
            (3, "ticker", "a", None)]
    ticks = spark.createDataFrame([(i, t, p, None, None, None, None, None, None, ts, "s", ts)
                                   for i, t, p, ts in rows], schemas.TICKS)
    got, cursor = R.incremental_extract(ticks, datetime(2026, 1, 1, 12))
    assert [r["id"] for r in got.collect()] == [2] and cursor == datetime(2026, 1, 1, 13)
    none, same = R.incremental_extract(ticks, cursor)
    assert none.count() == 0 and same == cursor


def test_replicate_by_cursor_matches_poll_loop(spark, odd):
    """The closed form equals a literal poll-by-poll loop on a sample of the span."""
    ticks = T.ticks(spark, odd).filter(F.col("created_at") < datetime(2026, 8, 5))
    start, end = datetime(2026, 8, 3), datetime(2026, 8, 5)
    got = {r["id"]: r["copied_at"] for r in R.replicate_by_cursor(ticks, start, end, 60).collect()}
    rows = [(r["id"], r["timestamp"], r["created_at"]) for r in ticks.collect()]
    from datetime import timedelta
    cursor, copied, poll = start - timedelta(minutes=5), {}, start
    while poll <= end:
        visible = [(i, ts) for i, ts, ca in rows if ts is not None and ca <= poll and ts > cursor]
        if visible:
            m = max(ts for _, ts in visible)
            for i, ts in visible:
                copied.setdefault(i, poll)
            cursor = m
        poll += timedelta(seconds=60)
    expected = {i: copied.get(i) for i, ts, _ in rows if ts is not None}
    assert got == expected


def test_quality_report_thresholds_and_empty_weather(spark, sf001):
    ticks, events = T.ticks(spark, sf001), T.dev_events(spark, sf001)
    empty = T.weather_obs(spark, sf001).limit(0)
    rows = {r["metric_name"]: r for r in Q.quality_report(ticks, events, empty, AS_OF).collect()}
    assert rows["weather_freshness"]["metric_value"] is None
    assert rows["weather_freshness"]["status"] == "warn"
    six_hours_old = spark.createDataFrame([(datetime(2026, 10, 31, 18),)], "timestamp timestamp_ntz")
    fresh = Q.quality_report(ticks, events, six_hours_old, AS_OF).filter(
        "metric_name = 'weather_freshness'").collect()[0]
    assert (fresh["metric_value"], fresh["status"]) == (6.0, "ok")


def test_surplus_rows_counts_null_and_repeats(spark):
    df = spark.createDataFrame([("1",), ("1",), ("1",), (None,), ("2",)], "id string")
    assert Q.surplus_rows(df).collect()[0][0] == 3
    assert [tuple(r) for r in Q.unique_failures(df).collect()] == [("1", 3)]


def test_not_null_failures_lists_each_missing_column(spark):
    df = spark.createDataFrame([(1, None, None), (2, "a", 1.0), (3, "b", None)],
                               "id bigint, pair string, price double")
    got = sorted(tuple(r) for r in Q.not_null_failures(df).collect())
    assert got == [("pair", 1), ("price", 1), ("price", 3)]


def test_freshness_reports_silent_feeds(spark, sf001):
    raw = {n: T.read_table(spark, sf001, n).limit(0) for n in ("ticks", "dev_events", "weather_obs")}
    rows = sorted(tuple(r) for r in P.source_freshness(raw, AS_OF).collect())
    assert rows == [("crypto", 0, None), ("github", 0, None), ("weather", 0, None)]
    assert P.table_summary(raw, AS_OF).count() == 0


def test_stage_activity_split_edge_cases(spark):
    rows = [(str(i), "PushEvent", "a", repo, None, None, None)
            for i, repo in enumerate(["a/b", "a/b/c", "solo", "/x", None])]
    df = spark.createDataFrame(rows, schemas.DEV_EVENTS)
    got = [(r["org_name"], r["repo_name"]) for r in A.stage_activity(df).orderBy("id").collect()]
    assert got == [("a", "b"), ("a", "b"), ("solo", ""), ("", "x"), (None, None)]


def test_headline_text_rounds_half_away_from_zero(spark):
    weather = spark.createDataFrame(
        [("x", 3, -1.0, Decimal("-1.05"), Decimal("9.45")),
         ("y", 2, 9.5, Decimal("0.00"), Decimal("9.50"))],
        "city string, data_points bigint, avg_temperature double, min_temperature decimal(5,2), "
        "max_temperature decimal(5,2)")
    prices = spark.createDataFrame([("c",)], "coin string")
    devs = spark.createDataFrame([], "rank int, actor string")
    row = P.report_headlines(prices, devs, weather).collect()[0]
    assert row["temperature_range"] == "-1.1°C to 9.5°C"
    assert row["avg_temperature"] == "4.3°C"
    assert row["most_active"] == "N/A" and row["total_data_points"] == 5


def test_approx_kpis_are_exact_at_small_counts(spark, sf001):
    from feedworks.plans import jobs
    exact = {r["metric"]: r["value"] for r in jobs.kpi_dashboard(spark, sf001).collect()}
    approx = {r["metric"]: r["value"] for r in jobs.approx_kpi_dashboard(spark, sf001).collect()}
    assert approx["Active Cryptocurrencies"] == float(exact["Active Cryptocurrencies"])
    assert approx["Developer Activity"] == float(exact["Developer Activity"])
    assert approx["Data Volume"] == float(exact["Data Volume"].replace(",", ""))


def test_approx_kpis_count_an_empty_name_but_no_null(spark):
    day = datetime(2026, 10, 31)
    daily = spark.createDataFrame([("", 1), ("a", 2), ("a", 3), (None, 4)], "coin string, data_points long")
    activity = spark.createDataFrame([("", day.date()), ("b", day.date()), (None, day.date())], "actor string, activity_date date")
    got = {r["metric"]: float(r["value"]) for r in P.approx_kpi_dashboard(daily, activity, datetime(2026, 11, 1)).collect()}
    assert got == {"Data Volume": 10, "Active Cryptocurrencies": 2, "Developer Activity": 2}


def test_append_raw_stamps_insert_time_and_keeps_types(spark, sf001, scratch):
    path = f"{scratch}/raw_weather"
    obs = T.weather_obs(spark, sf001).drop("created_at")
    L.append_raw(obs, "weather", path, datetime(2026, 11, 1, 0, 0, 1))
    L.append_raw(obs.limit(5), "weather", path, datetime(2026, 11, 2))
    back = spark.read.parquet(path)
    assert back.count() == obs.count() + 5
    assert dict(back.dtypes)["temperature"] == "decimal(5,2)"
    assert back.filter("insert_date = DATE'2026-11-02'").count() == 5
    assert back.select("id", "city", "temperature").exceptAll(
        obs.select("id", "city", "temperature")).count() == 5


def test_migrate_layout_renames_casts_and_defaults(spark):
    from pyspark.sql import types as TT
    old = spark.createDataFrame([(1, "Qorium ", "1.5"), (2, None, None)], "id bigint, coin string, price string")
    target = TT.StructType([TT.StructField("id", TT.LongType()), TT.StructField("pair", TT.StringType()),
                            TT.StructField("last", TT.DecimalType(20, 8)),
                            TT.StructField("volume", TT.DecimalType(20, 8)),
                            TT.StructField("note", TT.StringType())])
    got = L.migrate_layout(old, target, {"coin": "pair"}, {"last": F.col("price"), "volume": 0})
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in target]
    assert [tuple(r) for r in got.orderBy("id").collect()] == [
        (1, "Qorium ", Decimal("1.5"), Decimal(0), None), (2, None, None, Decimal(0), None)]
