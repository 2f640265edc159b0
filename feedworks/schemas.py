"""Explicit schemas of the raw tables, lake layouts and broker messages."""

from pyspark.sql import types as T

PRICE = T.DecimalType(20, 8)
MEASURE = T.DecimalType(5, 2)
NTZ = T.TimestampNTZType()
S = T.StringType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TICKS = _struct(("id", T.LongType()), ("type", S), ("pair", S), ("last", PRICE), ("bid", PRICE),
                ("ask", PRICE), ("high", PRICE), ("low", PRICE), ("volume", PRICE),
                ("timestamp", NTZ), ("source", S), ("created_at", NTZ))

OLD_TICKS = _struct(("id", T.LongType()), ("coin", S), ("price", PRICE), ("timestamp", NTZ),
                    ("source", S), ("created_at", NTZ))

DEV_EVENTS = _struct(("id", S), ("event_type", S), ("actor", S), ("repo", S), ("created_at", NTZ),
                     ("timestamp", NTZ), ("ingested_at", NTZ))

WEATHER_OBS = _struct(("id", T.LongType()), ("city", S), ("temperature", MEASURE),
                      ("humidity", T.IntegerType()), ("pressure", T.IntegerType()), ("weather", S),
                      ("description", S), ("wind_speed", MEASURE), ("timestamp", NTZ),
                      ("created_at", NTZ))

FEED_MESSAGES = _struct(("topic", S), ("partition", T.IntegerType()), ("offset", T.LongType()),
                        ("timestamp", NTZ), ("value", S))

API_RESPONSES = _struct(("response_id", T.LongType()), ("feed", S), ("request_key", S),
                        ("status", T.IntegerType()), ("body", S), ("fetched_at", NTZ))

TABLES = {
    "ticks": TICKS,
    "old_ticks": OLD_TICKS,
    "dev_events": DEV_EVENTS,
    "weather_obs": WEATHER_OBS,
    "feed_messages": FEED_MESSAGES,
    "api_responses": API_RESPONSES,
}

# Maximum text lengths of the raw tables' VARCHAR columns.
TICK_TEXT_LIMITS = {"type": 50, "pair": 50, "source": 50}
ACTIVITY_TEXT_LIMITS = {"id": 100, "type": 50, "actor": 100, "repo": 200}
WEATHER_TEXT_LIMITS = {"city": 100, "weather": 50, "description": 200}

# Topic names of the three feeds.
TICK_TOPIC = "crypto_prices"
ACTIVITY_TOPIC = "github_events"
WEATHER_TOPIC = "weather_data"
