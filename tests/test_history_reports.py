"""Repository, weather and outage reports on a few rows whose results are worked out by hand."""

from datetime import date, datetime

import pytest

from feedworks.operators.activity import activity_trends, repository_insights
from feedworks.operators.market import backtest_signals, return_correlations
from feedworks.operators.quality import daily_quality
from feedworks.operators.reports import feed_outages
from feedworks.operators.weather import weather_trends
from feedworks.sources.lake import repair_tick_history


def test_repository_insights_break_ties_by_name_and_keep_unknowns(spark):
    one, two = datetime(2026, 10, 1, 23), datetime(2026, 10, 2)
    rows = [("o", "a", "bo", "PushEvent", one), ("o", "a", "ann", "IssuesEvent", two), ("o", "a", None, "WatchEvent", None),
            ("o", "a", None, None, two), (None, None, None, "PushEvent", None)]
    staged = spark.createDataFrame(rows, "org_name string, repo_name string, actor string, event_type string, created_at timestamp_ntz")
    assert {tuple(r) for r in repository_insights(staged).collect()} == {
        ("o", "a", 4, 1, 0, 1, 2, 2, one, two, "ann", 1), (None, None, 1, 1, 0, 0, 0, 0, None, None, None, None)}


def test_weather_trends_compare_with_the_same_weekday_only(spark):
    rows = [("x", 10, 50, datetime(2026, 10, 1)), ("x", 20, None, datetime(2026, 10, 1, 12)), ("x", 18, 60, datetime(2026, 10, 8)),
            ("x", None, 40, datetime(2026, 10, 9)), (None, 1, 1, datetime(2026, 10, 8))]
    obs = spark.createDataFrame(rows, "city string, temperature int, humidity int, timestamp timestamp_ntz")
    obs = obs.withColumn("temperature", obs["temperature"].cast("decimal(5,2)"))
    got = {(r["city"], r["day"]): (r["data_points"], r["avg_temperature"], r["temperature_change"], r["humidity_change"])
           for r in weather_trends(obs).collect()}
    assert got == {("x", date(2026, 10, 1)): (2, 15.0, None, None), ("x", date(2026, 10, 8)): (1, 18.0, 3.0, 10.0),
                   ("x", date(2026, 10, 9)): (1, None, None, None), (None, date(2026, 10, 8)): (1, 1.0, None, None)}


def test_feed_outages_need_more_than_the_limit(spark):
    at = lambda hour, minute=0: datetime(2026, 10, 31, hour, minute)
    frame = lambda name, rows: spark.createDataFrame(rows, f"{name} string, timestamp timestamp_ntz")
    raw = {"ticks": frame("pair", [("p", at(0)), ("p", at(0)), ("p", at(6)), ("p", at(12, 30)), ("p", at(18, 1)), (None, at(18)), ("p", None)]),
           "dev_events": frame("id", [("1", at(17)), ("2", datetime(2026, 11, 2))]), "weather_obs": frame("city", [])}
    assert {tuple(r) for r in feed_outages(raw, datetime(2026, 11, 1)).collect()} == {
        ("crypto", "p", at(6), at(12, 30), 6.5), ("github", "all", at(17), None, 7.0)}


def test_activity_trends_count_recent_developers_once(spark):
    at = lambda month, day: datetime(2026, month, day, 23, 59)
    rows = [("ann", at(8, 1)), ("ann", at(8, 1)), ("bo", at(8, 8)), ("ann", at(8, 8)), (None, at(8, 8)), ("bo", None),
            ("cy", at(9, 6)), ("cy", at(9, 7)), ("ann", at(10, 20))]
    got = [tuple(r)[1:] for r in activity_trends(spark.createDataFrame(rows, "actor string, created_at timestamp_ntz")).orderBy("activity_date").collect()]
    assert got == [(2, 1, 1, 1, None), (3, 2, 1, 2, 50.0), (1, 1, 1, 3, None), (1, 1, 0, 1, None), (1, 1, 0, 1, None)]


def test_daily_quality_counts_copies_on_their_own_day(spark):
    at = lambda day, hour=0: datetime(2026, 10, day, hour)
    rows = [(1, "x", at(1), at(1)), (2, "x", at(1), at(1, 6)), (3, "x", at(1), at(2)), (4, None, at(3), at(2)), (5, "x", None, at(2)), (6, "x", None, at(2))]
    raw = spark.createDataFrame(rows, "id long, city string, timestamp timestamp_ntz, created_at timestamp_ntz")
    assert {tuple(r) for r in daily_quality(raw, "created_at", ["city", "timestamp"]).collect()} == {
        (date(2026, 10, 1), 2, 0, 1, 0, 0), (date(2026, 10, 2), 4, 3, 1, 1, 1)}


def test_backtest_takes_the_first_priced_row_after_the_horizon(spark):
    at = lambda day, hour=0: datetime(2026, 10, day, hour)
    rows = [(1, "p", at(1), "10", "BUY"), (2, "p", at(2), None, "BUY"), (4, "p", at(2), "12", "HOLD"), (3, "p", at(2), "11", "HOLD"),
            (5, "p", at(9, 5), "6", "SELL"), (6, "p", None, "7", "BUY"), (7, None, at(1), "7", "BUY"), (8, "q", at(3), "1", "BUY")]
    signals = spark.createDataFrame(rows, "id long, pair string, timestamp timestamp_ntz, price string, signal string")
    got = {(r[0], r[1]): tuple(r)[2:] for r in backtest_signals(signals.withColumn("price", signals["price"].cast("decimal(20,8)"))).collect()}
    assert got == {("p", "BUY"): (3, 1, pytest.approx(10.0), 1.0), ("p", "HOLD"): (2, 2, pytest.approx(-(50 + 500 / 11) / 2), 0.0),
                   ("p", "SELL"): (1, 0, None, None), ("q", "BUY"): (1, 0, None, None)}


def test_return_correlations_list_every_two_coins(spark):
    prices = {"a": (10, 11, 10, 12), "b": (20, 22, 20, 24), "c": (5, 5, 5, 5), "d": (1, None, 1, None)}
    rows = [(coin, datetime(2026, 10, i + 1), None if p is None else float(p)) for coin, line in prices.items() for i, p in enumerate(line)]
    got = {tuple(r)[:3]: r[3] for r in return_correlations(spark.createDataFrame(rows, "coin string, day timestamp_ntz, avg_price double")).collect()}
    assert got == {("a", "b", 3): pytest.approx(1.0), ("a", "c", 3): None, ("b", "c", 3): None,
                   ("a", "d", 0): None, ("b", "d", 0): None, ("c", "d", 0): None}


def test_repaired_history_keeps_the_first_of_equal_ticks(spark):
    at = lambda hour: datetime(2026, 10, 1, hour)
    rows = [(3, "p", at(10), "kestrel-ex", at(2)), (2, "p", at(10), "kestrel-ex", at(2)), (1, "p", at(1), "kestrel-ex", at(3)),
            (4, "p", at(1), None, at(1)), (5, "p", None, None, at(1)), (6, "p", None, None, at(1))]
    history = spark.createDataFrame(rows, "id long, pair string, timestamp timestamp_ntz, source string, created_at timestamp_ntz")
    assert sorted((r["id"], r["timestamp"], r["copies"]) for r in repair_tick_history(history).filter("timestamp IS NOT NULL").collect()) == [
        (1, datetime(2026, 9, 30, 16), 1), (2, at(1), 2), (4, at(1), 1)]
    assert {(r["id"], r["copies"]) for r in repair_tick_history(history).filter("timestamp IS NULL").collect()} == {(5, 1), (6, 1)}
