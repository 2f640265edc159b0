"""Message routing and validation, reject reasons, and the first-write-wins insert."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from feedworks.operators import ingest as I
from feedworks.sources import messages as M
from feedworks.sources import tables as T


def _messages(spark, values, topic):
    rows = [(topic, 0, i, datetime(2026, 8, 3), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                       "timestamp timestamp_ntz, value string")


def _validate(spark, values, topic):
    validated = I.VALIDATORS[topic](M.decode_topic(_messages(spark, values, topic), topic))
    return {r["offset"]: r for r in validated.collect()}


def test_tick_routing_and_reasons(spark):
    # Made-up tick messages covering each routing and rejection case.
    values = [
        '{"type": "ticker", "pair": "btc_jpy", "last": 0.123456785, "bid": "5.5", "timestamp": "2026-10-10T11:58:52Z"}',
        '{"coin": "bitcoin", "price": 7}',
        '{"coin": "bitcoin", "price": null, "source": null}',
        '{"type": "ticker"}',
        '{"type": "trade", "pair": "x"}',
        '{bad', '', '[]', 'null', '42',
        '{"type": "ticker", "last": "n/a"}',
        '{"type": "ticker", "last": 1e13}',
        '{"type": "ticker", "last": true}',
        '{"type": "ticker", "timestamp": "2026-02-30T00:00:00"}',
        '{"type": "ticker", "pair": "' + "p" * 51 + '"}',
        '{"coin": "' + "c" * 51 + '", "price": "x"}',
    ]
    got = _validate(spark, values, "crypto_prices")
    assert got[0]["reason"] is None
    assert got[0]["last"] == Decimal("0.12345679") and got[0]["bid"] == Decimal("5.5")
    assert got[0]["timestamp"] == datetime(2026, 10, 10, 11, 58, 52)
    legacy = got[1]
    assert (legacy["type"], legacy["pair"], legacy["source"], legacy["timestamp"]) == \
        ("legacy", "bitcoin", "legacy", None)
    assert legacy["last"] == legacy["low"] == Decimal(7) and legacy["volume"] == 0
    assert got[2]["reason"] is None and got[2]["last"] is None and got[2]["source"] is None
    assert got[3]["reason"] is None and got[3]["pair"] is None
    expected = {4: "unroutable", 5: "malformed", 6: "malformed", 7: "not_object", 8: "not_object",
                9: "not_object", 10: "bad_value", 11: "bad_value", 12: "bad_value",
                13: "bad_value", 14: "too_long", 15: "bad_value"}
    assert {k: got[k]["reason"] for k in expected} == expected


def test_weather_rounding_and_reasons(spark):
    # A made-up observation and deliberately broken variants of it.
    base = {"city": "Nørhavn", "temperature": 1.005, "humidity": 65.5, "pressure": 1013,
            "weather": "Rain", "description": "light rain", "wind_speed": "3.5",
            "timestamp": "2026-08-03T00:00:00"}
    import json
    values = [json.dumps(base, ensure_ascii=False),
              json.dumps({**base, "temperature": 999.995}),
              json.dumps({k: v for k, v in base.items() if k != "city"}),
              json.dumps({**base, "temperature": "warm"}),
              json.dumps({**base, "city": "x" * 101}),
              json.dumps({**base, "weather": None})]
    got = _validate(spark, values, "weather_data")
    ok = got[0]
    assert ok["reason"] is None and ok["city"] == "Nørhavn"
    assert ok["temperature"] == Decimal("1.01") and ok["humidity"] == 66
    assert ok["wind_speed"] == Decimal("3.50")
    assert [got[i]["reason"] for i in range(1, 6)] == ["bad_value", "missing_key", "bad_value",
                                                       "too_long", None]


def test_activity_reasons(spark):
    import json
    # A made-up event and deliberately broken variants of it.
    base = {"id": "1", "type": "PushEvent", "actor": "a", "repo": "o/r",
            "created_at": "2026-08-03T00:00:00Z", "timestamp": "2026-08-03T00:00:01"}
    values = [json.dumps(base), json.dumps({**base, "id": None}),
              json.dumps({k: v for k, v in base.items() if k != "repo"}),
              json.dumps({**base, "created_at": "yesterday"}),
              json.dumps({**base, "repo": "r" * 201}), json.dumps({**base, "actor": None})]
    got = _validate(spark, values, "github_events")
    assert [got[i]["reason"] for i in range(6)] == [None, "null_id", "missing_key", "bad_value",
                                                    "too_long", None]


def test_every_message_is_accepted_rejected_or_a_repeat(spark, sf001):
    messages = T.feed_messages(spark, sf001)
    for topic, validate in I.VALIDATORS.items():
        validated = validate(M.decode_topic(messages, topic))
        total = messages.filter(F.col("topic") == topic).count()
        good = I.accepted(validated).count()
        bad = I.rejected(validated, topic).count()
        assert good + bad == total, topic
        assert bad > 0, topic


def test_insert_if_absent_first_write_wins(spark):
    # Made-up stored ids and incoming rows, with repeats and a NULL id.
    existing = spark.createDataFrame([("1",)], "id string")
    incoming = spark.createDataFrame(
        [("1", 0, 0, "a"), ("2", 0, 5, "late"), ("2", 0, 3, "first"), (None, 0, 1, "no id"),
         ("3", 1, 0, "p1"), ("3", 0, 9, "p0")],
        "id string, partition int, offset bigint, note string")
    got = {r["id"]: r["note"] for r in
           I.insert_if_absent(existing, incoming, "id", ("partition", "offset")).collect()}
    assert got == {"2": "first", "3": "p0"}
    again = I.insert_if_absent(existing.unionByName(spark.createDataFrame([("2",), ("3",)], "id string")),
                               incoming, "id", ("partition", "offset"))
    assert again.count() == 0


def test_publish_round_trip(spark, odd):
    from feedworks.plans import jobs
    out = jobs.publish_feed_messages(spark, odd)
    ticks = T.ticks(spark, odd)
    assert out.count() == ticks.count() + T.dev_events(spark, odd).count() + \
        T.weather_obs(spark, odd).count()
    decoded = I.tick_messages(M.decode_topic(out.withColumn("partition", F.lit(0))
                                             .withColumn("offset", F.col("source_id").cast("bigint")),
                                             "crypto_prices"))
    back = I.accepted(decoded).select(F.col("offset").alias("id"), *I.TICK_COLUMNS)
    # Ticker rows survive publish -> validate unchanged.  Stored legacy rows carry
    # type 'legacy' without coin/price keys, so the router refuses them, as it should.
    back = back.filter(F.col("type") == "ticker")
    original = ticks.filter(F.col("type") == "ticker").select("id", *I.TICK_COLUMNS)
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_publish_round_trip_weather_and_activity(spark, odd):
    from feedworks.plans import jobs
    out = jobs.publish_feed_messages(spark, odd)
    framed = (out.withColumn("partition", F.lit(0))
              .withColumn("offset", F.col("source_id").cast("bigint")))
    weather = I.accepted(I.weather_messages(M.decode_topic(framed, "weather_data")))
    stored_obs = T.weather_obs(spark, odd).select("id", *I.WEATHER_COLUMNS)
    back_obs = weather.select(F.col("offset").alias("id"), *I.WEATHER_COLUMNS)
    assert back_obs.exceptAll(stored_obs).count() == 0
    assert stored_obs.exceptAll(back_obs).count() == 0
    activity = I.accepted(I.activity_messages(M.decode_topic(
        framed.withColumn("offset", F.monotonically_increasing_id()), "github_events")))
    stored_events = T.dev_events(spark, odd).filter(F.col("id").isNotNull()).select(*I.ACTIVITY_COLUMNS)
    assert activity.select(*I.ACTIVITY_COLUMNS).exceptAll(stored_events).count() == 0
    assert stored_events.exceptAll(activity.select(*I.ACTIVITY_COLUMNS)).count() == 0


def test_copies_of_a_message_give_one_row(spark):
    # Made-up messages: offset 1 is delivered twice (a copy with a later broker time).
    rows = [("weather_data", 0, 0, datetime(2026, 8, 3), '{"bad'),
            ("weather_data", 0, 1, datetime(2026, 8, 3), '{"city": "x"}'),
            ("weather_data", 0, 1, datetime(2026, 8, 4), '{"city": "x"}'),
            ("crypto_prices", 0, 1, datetime(2026, 8, 3), '{"type": "ticker"}'),
            ("crypto_prices", 0, 1, datetime(2026, 8, 5), '{"type": "ticker"}')]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                           "timestamp timestamp_ntz, value string")
    rejected = sorted((r["offset"], r["reason"]) for r in I.reject_feed_messages(messages).collect())
    assert rejected == [(0, "malformed"), (1, "missing_key")]
    ticks = I.accepted(I.tick_messages(M.decode_topic(messages, "crypto_prices")))
    assert ticks.count() == 1


def test_only_whole_documents_and_full_date_times_pass(spark):
    # Made-up messages: text after the document, a repeated key, two documents, and dates without a time.
    from feedworks.operators import ingest
    from feedworks.sources import messages
    values = {0: '{"type": "ticker", "pair": "a"} xyz', 1: '{"type": "ticker", "pair": "a", "pair": "b"}',
              2: '{"type": "ticker"}, {"type": "ticker"}', 3: '{"type": "ticker", "timestamp": "2026"}',
              4: '{"type": "ticker", "timestamp": "123456"}', 5: '{"type": "ticker", "timestamp": "2026-08-03T10:00:00Z"}',
              6: "null", 7: "", 8: '{"type": "ticker"}] xyz'}
    rows = spark.createDataFrame([(0, k, v) for k, v in values.items()], "partition int, offset bigint, value string")
    found = {r["offset"]: (r["reason"], r["pair"]) for r in ingest.tick_messages(messages.decode_topic(rows)).collect()}
    assert found == {0: ("malformed", None), 1: (None, "b"), 2: ("malformed", None), 3: ("bad_value", None),
                     4: ("bad_value", None), 5: (None, None), 6: ("not_object", None), 7: ("malformed", None),
                     8: ("malformed", None)}


def test_decoding_messages_runs_nothing_and_keeps_one_copy_of_each(spark):
    """Made-up messages: copies, the same offset in two partitions, and unknown places."""
    rows = [(0, 1, "{}"), (0, 1, "{}"), (1, 1, "{}"), (None, 1, None), (None, 1, None), (0, None, "x")]
    landed = spark.createDataFrame(rows, "partition int, offset long, value string").coalesce(2)
    spark.sparkContext.setJobGroup("decoding", "")
    try:
        decoded = M.decode_topic(landed)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("decoding")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    found = [tuple(r) for r in decoded.select("partition", "offset", "value").collect()]
    assert len(found) == 4 and set(found) == set(rows)
