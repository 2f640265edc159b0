"""Moving averages, VWAP and signals: blocked windows equal plain windows; worked examples."""

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators import market as M
from feedworks.operators import parallel
from feedworks.sources import tables as T
from tests.frames import assert_same_rows


def _plain(ticks):
    """Brute force: the windows over whole pairs, as a single-key plan would run them."""
    rows = M.quote_metrics(M.ticker_rows(ticks))
    order = [F.col("timestamp").asc_nulls_last(), F.col("id")]
    w = Window.partitionBy("pair").orderBy(*order)
    wv = (Window.partitionBy("pair", F.to_date("timestamp")).orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, 0))
    vwap = F.try_divide(F.sum(F.col("price") * F.col("volume")).over(wv).cast("double"),
                        F.sum("volume").over(wv).cast("double"))
    return rows.select("id", F.avg("price").over(w.rowsBetween(-19, 0)).cast("double"),
                       F.avg("price").over(w.rowsBetween(-49, 0)).cast("double"), vwap)


@pytest.mark.parametrize("target_rows", [3, 17, 200])
def test_blocked_windows_equal_plain_windows(spark, odd, target_rows):
    ticks = T.ticks(spark, odd)
    got = M.stage_ticks(ticks, target_rows=target_rows).select("id", "ma_20", "ma_50", "vwap")
    assert_same_rows(got.collect(), _plain(ticks).collect(), rel=1e-12)


@pytest.mark.parametrize("target_rows", [500, None])
def test_tasks_do_not_grow_with_the_rows(spark, sf001, monkeypatch, target_rows):
    """With blocks and with whole pairs, of which the largest has 1,277 of the 13,000 rows."""
    ticks = T.ticks(spark, sf001)
    expected = M.stage_ticks(ticks).collect()
    monkeypatch.setattr(parallel, "TASK_ROWS", 500)
    got = M.stage_ticks(ticks, target_rows=target_rows)
    assert_same_rows(got.collect(), expected, rel=1e-12)
    assert got.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0] < 3000


def test_result_does_not_depend_on_partitioning(spark, sf001):
    ticks = T.ticks(spark, sf001)
    a = M.tick_signals(ticks, target_rows=50).collect()
    b = M.tick_signals(ticks.repartition(13, "id"), target_rows=50).collect()
    assert_same_rows(a, b, rel=0)


def _example(spark):
    # A made-up pair with one legacy row in between, as in the documented example.
    rows = [
        (1, "ticker", "btc_jpy", "100", "99", "101", "0", datetime(2024, 1, 1, 0, 10)),
        (2, "ticker", "btc_jpy", "110", "0", "111", "10", datetime(2024, 1, 1, 0, 40)),
        (3, "ticker", "btc_jpy", "120", "120", "123", "30", datetime(2024, 1, 1, 3, 0)),
        (4, "legacy", "btc_jpy", "999", "999", "999", "0", datetime(2024, 1, 1, 3, 30)),
        (5, "ticker", "btc_jpy", "117", "117", "117", "39", datetime(2024, 1, 2, 0, 0)),
    ]
    data = [(i, t, p, Decimal(l), Decimal(b), Decimal(a), Decimal(l), Decimal(l), Decimal(v), ts,
             "x", ts) for i, t, p, l, b, a, v, ts in rows]
    return spark.createDataFrame(data, schemas.TICKS)


def test_worked_example_stage_ticks(spark):
    got = {r["id"]: r for r in M.stage_ticks(_example(spark), target_rows=2).collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[1]["spread_percentage"] == pytest.approx(2.020202, abs=1e-6)
    assert got[2]["spread_percentage"] == 0.0
    assert [got[i]["ma_20"] for i in (1, 2, 3, 5)] == [100, 105, 110, 111.75]
    assert got[1]["vwap"] is None
    assert got[2]["vwap"] == 110
    assert got[3]["vwap"] == pytest.approx(117.5)
    assert got[5]["vwap"] == 117


def test_worked_example_mart_and_signals(spark):
    hourly = M.hourly_prices(_example(spark))
    mart = {r["hour"]: r for r in M.hourly_market_analytics(hourly).collect()}
    h0, h3, d2 = (datetime(2024, 1, 1, 0), datetime(2024, 1, 1, 3), datetime(2024, 1, 2))
    assert mart[h0]["avg_price"] == 105 and mart[h0]["pct_change"] is None
    assert mart[h3]["pct_change"] == pytest.approx(14.285714, abs=1e-6)
    assert mart[h3]["volume_pct_change"] == pytest.approx(200)
    assert mart[h3]["daily_avg_price"] == pytest.approx(112.5)
    assert (mart[h3]["volatility_level"], mart[h3]["volume_trend"]) == ("High", "High")
    assert (mart[d2]["volatility_level"], mart[d2]["volume_trend"]) == ("Medium", "Medium")
    signals = {r["id"]: r["signal"] for r in M.tick_signals(_example(spark)).collect()}
    assert signals[1] == "HOLD"  # a price equal to its own average is neither above nor below


def test_daily_summary_and_dashboard_example(spark):
    ticks = _example(spark)
    as_of = datetime(2024, 1, 2, 1)
    daily = {r["day"]: r for r in M.daily_price_summary(ticks, as_of, 30).collect()}
    d1, d2 = daily[datetime(2024, 1, 1)], daily[datetime(2024, 1, 2)]
    assert (d1["avg_price"], d1["volatility"]) == (110, 10)
    assert d1["pct_above_ma20"] == pytest.approx(2 / 3)
    assert (d2["avg_price"], d2["volatility"], d2["pct_above_ma20"]) == (117, None, 1.0)
    dash = M.market_dashboard(ticks, M.daily_price_summary(ticks, as_of, 30)).collect()[0]
    assert dash["avg_price_30d"] == pytest.approx(113.5)
    assert dash["avg_daily_volatility"] == 10
    assert dash["pct_change_30d"] == pytest.approx(3.083700, abs=1e-6)
    assert dash["signal"] == "BUY"
    summary = M.price_summary(ticks, as_of, 24).collect()[0]
    assert (summary["data_points"], summary["avg_price"]) == (3, 412)


def test_sharpe_ratio_example(spark):
    daily = spark.createDataFrame(
        [("c", datetime(2024, 1, d), p) for d, p in ((1, 100.0), (2, 110.0), (3, 99.0), (4, 108.9))],
        "coin string, day timestamp_ntz, avg_price double")
    returns = M.daily_returns(daily, datetime(2024, 1, 5), 30)
    assert M.sharpe_ratio(returns).collect()[0]["sharpe_ratio"] == pytest.approx(5.515131, abs=1e-6)
    flat = daily.withColumn("avg_price", F.lit(5.0))
    assert M.sharpe_ratio(M.daily_returns(flat, datetime(2024, 1, 5), 30)).collect()[0][1] is None


def test_daily_summary_context_rows_equal_full_history(spark, sf001):
    """Keeping only 19 rows before the cutoff gives the same moving averages as all history."""
    ticks = T.ticks(spark, sf001)
    as_of = datetime(2026, 11, 1)
    got = M.daily_price_summary(ticks, as_of, 14, target_rows=40)
    rows = M.windowed_ticks(M.ticker_rows(ticks).select("id", "pair", "timestamp",
                                                         F.col("last").alias("price")), (20,))
    above = F.coalesce((F.col("_n_20") > 0) & (F.col("price") * F.col("_n_20") > F.col("_sum_20")),
                       F.lit(False))
    full = (rows.filter(F.col("timestamp") > F.lit("2026-10-18 00:00:00").cast("timestamp_ntz"))
            .groupBy(F.col("pair").alias("coin"), F.to_date("timestamp").cast("timestamp_ntz"))
            .agg(F.count_if(above) / F.count(F.lit(1))))
    assert_same_rows(got.select("coin", "day", "pct_above_ma20").collect(), full.collect())


def test_block_size_from_session_setting(spark, sf001):
    from feedworks.plans import jobs
    plain = jobs.moving_averages(spark, sf001).collect()
    spark.conf.set("feedworks.blockRows", "25")
    try:
        blocked = jobs.moving_averages(spark, sf001)
        plan = blocked._jdf.queryExecution().executedPlan().toString()
        assert "_bseg" in plan  # the blocked plan ran
        assert_same_rows(blocked.collect(), plain, rel=1e-12)
    finally:
        spark.conf.unset("feedworks.blockRows")


@pytest.mark.parametrize("block_rows", [None, 25])
def test_staged_ticks_are_sorted_once_and_without_quote_metrics(spark, sf001, block_rows):
    staged = M.stage_ticks(T.ticks(spark, sf001), target_rows=block_rows)
    plan = spark._jvm.PythonSQLUtils.explainString(staged._jdf.queryExecution(), "formatted")
    sorts = re.findall(r"\) Sort\nInput \[\d+\]: \[(.*?)\]\n", plan)
    wide = [columns for columns in sorts if "high#" in columns]
    assert len(wide) == 1 and "spread" not in wide[0]


def test_ticks_without_time_follow_the_last_day_and_share_one_price(spark):
    """Nulls in every column that may have them, and equal times."""
    day, one = datetime(2026, 10, 1, 12), Decimal(1)
    rows = [(i, "ticker", pair, price, one, one, one, one, volume, time, "made up")
            for i, (pair, price, volume, time) in enumerate([
                ("a", Decimal(2), one, None), ("a", Decimal(4), Decimal(3), None), ("a", None, one, day),
                ("a", Decimal(8), one, day), ("a", Decimal(6), None, day + timedelta(days=1)), (None, one, one, None)])]
    ticks = spark.createDataFrame(rows, "id long, type string, pair string, last decimal(20,8), bid decimal(20,8), "
                                  "ask decimal(20,8), high decimal(20,8), low decimal(20,8), volume decimal(20,8), "
                                  "timestamp timestamp_ntz, source string")
    expected = {0: (5.333333, 2.0), 1: (5.0, 3.5), 2: (None, None), 3: (8.0, 4.0), 4: (7.0, None), 5: (1.0, 1.0)}
    for block_rows in (None, 1, 2):
        got = {r["id"]: (r["ma_20"] and round(r["ma_20"], 6), r["vwap"])
               for r in M.stage_ticks(ticks, target_rows=block_rows).collect()}
        assert got == expected
