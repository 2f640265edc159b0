"""Landed poller responses turned into flat feed rows."""

from datetime import datetime

from feedworks.sources import responses as R


def _responses(spark, rows):
    return spark.createDataFrame(
        [(i, feed, key, status, body, datetime(2026, 8, 3, 0, 0, i))
         for i, (feed, key, status, body) in enumerate(rows)],
        "response_id bigint, feed string, request_key string, status int, body string, "
        "fetched_at timestamp_ntz")


def test_normalize_ticker_edge_cases(spark):
    # Made-up ticker bodies for each documented case.
    rows = [("ticker", "btc_jpy", 200, '{"last": "5.5"}'),
            ("ticker", "btc_jpy", 200, '{}'),
            ("ticker", "btc_jpy", 200, '{"last": null}'),
            ("ticker", "btc_jpy", 500, '{"last": 1}'),
            ("ticker", "btc_jpy", 200, '{"last": "-"}'),
            ("ticker", "btc_jpy", 200, '{"last": " -1.5e2 ", "bid": 3, "volume": "7.25"}'),
            ("ticker", "btc_jpy", 200, '[1, 2]'),
            ("ticker", "btc_jpy", 200, '<html>busy</html>')]
    got = {r["response_id"]: r for r in R.normalize_ticker_responses(_responses(spark, rows)).collect()}
    assert sorted(got) == [0, 5]
    assert (got[0]["last"], got[0]["bid"], got[0]["volume"]) == (5.5, 0.0, 0.0)
    assert (got[5]["last"], got[5]["bid"], got[5]["volume"]) == (-150.0, 3.0, 7.25)
    assert got[0]["pair"] == "btc_jpy" and got[0]["type"] == "ticker"


def test_flatten_activity_keeps_good_elements(spark):
    # A made-up response body: one good event, one without actor, one with a bad time.
    body = ('[{"id": "1", "type": "PushEvent", "actor": {"login": "a"}, "repo": {"name": "o/r"},'
            ' "created_at": "2026-08-03T01:02:03Z"},'
            ' {"id": "2", "type": "PushEvent", "repo": {"name": "o/r"}, "created_at": "x"},'
            ' {"id": "3", "type": "WatchEvent", "actor": {"login": "b"}, "repo": {"name": "solo"},'
            ' "created_at": "not a time"}]')
    rows = [("activity", None, 200, body), ("activity", None, 404, body),
            ("activity", None, 200, '{"message": "rate limited"}')]
    got = R.flatten_activity_responses(_responses(spark, rows)).collect()
    assert [(r["position"], r["id"], r["actor"]) for r in got] == [(0, "1", "a"), (2, "3", "b")]
    assert got[0]["created_at"] == datetime(2026, 8, 3, 1, 2, 3)
    assert got[1]["created_at"] is None


def test_flatten_weather_first_condition_only(spark):
    # Made-up weather bodies: good, empty condition list, no wind, explicit nulls.
    good = ('{"main": {"temp": 1.5, "humidity": 80, "pressure": 1000}, "wind": {"speed": 2},'
            ' "weather": [{"main": "Rain", "description": "light rain"}, {"main": "Mist", "description": "mist"}]}')
    empty = '{"main": {"temp": 1.5, "humidity": 80, "pressure": 1000}, "wind": {"speed": 2}, "weather": []}'
    no_wind = '{"main": {"temp": 1.5, "humidity": 80, "pressure": 1000}, "weather": [{"main": "Rain", "description": "x"}]}'
    nulls = ('{"main": {"temp": null, "humidity": 80, "pressure": 1000}, "wind": {"speed": 2},'
             ' "weather": [{"main": null, "description": "x"}]}')
    rows = [("weather", "Ostbrook", 200, b) for b in (good, empty, no_wind, nulls)]
    got = {r["response_id"]: r for r in R.flatten_weather_responses(_responses(spark, rows)).collect()}
    assert sorted(got) == [0, 3]
    assert (got[0]["weather"], got[0]["description"], got[0]["temperature"]) == ("Rain", "light rain", 1.5)
    assert got[3]["temperature"] is None and got[3]["weather"] is None
