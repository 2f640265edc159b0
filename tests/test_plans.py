"""Plans stay JVM-side, push filters to the scan, and serving objects answer as the jobs do."""

import os
import re

import pytest

from feedworks.plans import jobs

JOB_NAMES = re.findall(r"^def ([a-z_]+)\(spark: SparkSession, data_dir: str\)",
                       open(jobs.__file__).read(), re.M)
SIDE_EFFECTS = {"snapshot_ticks_to_lake", "snapshot_activity_to_lake", "snapshot_weather_to_lake",
                "migrate_tick_layout", "refresh_marts", "publish_views", "ingest_to_marts"}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", [n for n in JOB_NAMES if n not in SIDE_EFFECTS])
def test_no_python_in_plans(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_lookback_filter_reaches_the_scan(spark, small):
    from datetime import datetime

    from feedworks.operators import market
    from feedworks.sources import tables
    summary = market.price_summary(tables.ticks(spark, small), datetime(2026, 11, 1))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(timestamp", plan)
    assert "ReadSchema: struct<pair:string,last:decimal(20,8),timestamp:timestamp_ntz>" in plan


def test_publish_views_and_functions(spark, small):
    published = {(r["namespace"], r["name"]): r["kind"] for r in jobs.publish_views(spark, small).collect()}
    assert published[("analyst", "volatility_report")] == "function"
    assert spark.table("reporting.crypto_dashboard").count() == jobs.market_dashboard(spark, small).count()
    coin = jobs.sharpe_ratio(spark, small).filter("sharpe_ratio IS NOT NULL").first()
    if coin is not None:
        got = spark.sql(f"SELECT analytics.calculate_sharpe_ratio('{coin['coin']}')").first()[0]
        assert got == pytest.approx(coin["sharpe_ratio"], rel=1e-9)
    again = {(r["namespace"], r["name"]) for r in jobs.publish_views(spark, small).collect()}
    assert again == set(published)


def test_refresh_marts_is_repeatable(spark, small):
    first = {r["table_name"]: r["record_count"] for r in jobs.refresh_marts(spark, small).collect()}
    second = {r["table_name"]: r["record_count"] for r in jobs.refresh_marts(spark, small).collect()}
    assert first == second
    assert spark.table("marts.crypto_analytics").count() == first["crypto_analytics"]
    assert spark.table("marts.developer_activity").count() == first["developer_activity"]


def test_scheduled_reports_repeat_and_append_metrics(spark, small):
    from feedworks.plans import outputs
    metrics = lambda: outputs.read_table_or_none(spark, "data_quality_metrics").count()
    first = jobs.scheduled_reports(spark, small).collect()[0]
    before = metrics()
    assert jobs.scheduled_reports(spark, small).collect()[0] == first
    assert metrics() == before + 3
    assert first[:7] == jobs.report_headlines(spark, small).collect()[0]
    assert first["crypto_nulls"] == jobs.null_rows(spark, small).first()[0]


def test_jobs_write_their_outputs(spark, small):
    from feedworks.plans import outputs
    jobs.quality_report(spark, small)
    jobs.reject_feed_messages(spark, small)
    jobs.incremental_extract_ticks(spark, small)
    assert spark.read.parquet(outputs.location(spark, "tables", "data_quality_metrics")).count() >= 3
    assert outputs.load_cursor(spark, "crypto_prices") is not None
    first = jobs.insert_new_activity(spark, small).count()
    stored = outputs.read_table_or_none(spark, f"backfilled_activity/{outputs.key_of(small)}").count()
    assert jobs.insert_new_activity(spark, small).count() == first == stored
    assert outputs.read_table_or_none(spark, f"backfilled_activity/{outputs.key_of(small)}").count() == stored


def test_command_line_runner(spark, small, scratch, capsys):
    from feedworks.__main__ import main
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "hourly_market_analytics" in listed and "stream_price_summary" in listed
    main(["null_rows", small, "--out", f"{scratch}/null_rows"])
    assert spark.read.parquet(f"{scratch}/null_rows").collect() == jobs.null_rows(spark, small).collect()


def copy_of(spark, small, scratch, **tables):
    """The sample tables in a new folder, some of them replaced."""
    for name in ("ticks", "dev_events", "weather_obs", "api_responses"):
        tables.get(name, spark.read.parquet(f"{small}/{name}.parquet")).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_snapshot_of_an_emptied_table_keeps_the_old_copy(spark, small, scratch):
    data = copy_of(spark, small, scratch)
    first = jobs.snapshot_weather_to_lake(spark, data).count()
    spark.read.parquet(f"{small}/weather_obs.parquet").limit(0).write.mode("overwrite").parquet(f"{data}/weather_obs.parquet")
    assert jobs.snapshot_weather_to_lake(spark, data).count() == first > 0


def test_backfill_returns_only_rows_of_its_own_input(spark, small, scratch):
    data = copy_of(spark, small, scratch)
    assert jobs.insert_new_activity(spark, data).count() > 0
    spark.read.parquet(f"{small}/api_responses.parquet").limit(0).write.mode("overwrite").parquet(f"{data}/api_responses.parquet")
    assert jobs.insert_new_activity(spark, data).count() == 0


def test_extract_goes_on_from_the_saved_cursor(spark, small):
    first = jobs.incremental_extract_ticks(spark, small, cursor="2026-10-31 12:00:00")
    assert first.count() > 0
    assert jobs.incremental_extract_ticks(spark, small).count() == 0


def test_sharpe_function_uses_30_days_by_default(spark, small):
    rows = {(r["coin"], r["lookback_days"]): r["sharpe_ratio"] for r in jobs.compare_sharpe_ratios(spark, small).collect()}
    for coin, ratio in jobs.sharpe_ratio(spark, small).filter("coin IS NOT NULL").collect():
        assert rows[coin, 30] == (ratio if ratio is None else pytest.approx(ratio, rel=1e-9))
        assert rows[coin, 30] == spark.sql("SELECT analytics.calculate_sharpe_ratio(?)", [coin]).first()[0]
    spark.createDataFrame([(f"2026-10-2{i}", p) for i, p in enumerate((100.0, 110.0, 99.0, 108.9))], "day string, p double") \
        .selectExpr("'x' AS coin", "CAST(day AS TIMESTAMP_NTZ) AS day", "p AS avg_price").createOrReplaceTempView("four_days")
    prices = "(SELECT transform(array_sort(collect_list(struct(day, avg_price))), x -> x.avg_price) FROM four_days)"
    assert spark.sql(f"SELECT sqrt(365) * analytics.mean_to_deviation(analytics.price_returns({prices}))").first()[0] \
        == pytest.approx(5.515131, abs=1e-6)
