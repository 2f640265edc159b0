"""Landed HTTP responses of the feed pollers, turned into feed messages.

The pollers' per-response parsing runs as Spark expressions over a table of
landed responses (``response_id, feed, request_key, status, body,
fetched_at``), one row in, at most one row out (or one per array element).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.parallel import filter_computed, spread
from feedworks.sources import messages as M

TICKER_FIELDS = ("last", "bid", "ask", "high", "low", "volume")
# Text accepted as a decimal number: sign, digits with an optional point,
# optional exponent, surrounding spaces.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
DEFAULT_VENUE = "coincheck"


def _parsed(responses: DataFrame, feed: str) -> DataFrame:
    good = responses.filter((F.col("feed") == feed) & (F.col("status") == 200))
    if not good.isStreaming:
        good = spread(good)
    return M.with_json(good, "body")


def _ticker_number(v: Column) -> tuple[Column, Column]:
    """``(value, drop)``: a missing key is 0; a number or numeric text its value; else drop."""
    k = M.kind(v)
    number = k.startswith("DECIMAL") | k.isin(*M.NUMERIC_KINDS)
    as_text = M.text(v)
    numeric_text = (k == "STRING") & as_text.rlike(DECIMAL_TEXT)
    value = (F.when(~M.present(v), F.lit(0.0))
             .when(number, F.try_variant_get(v, "$", "double"))
             .when(numeric_text, F.trim(as_text).try_cast("double")))
    return value, value.isNull()


def normalize_ticker_responses(responses: DataFrame, venue: str = DEFAULT_VENUE) -> DataFrame:
    """One flat ticker message per good ticker response.

    Skips non-200 responses, bodies that are not a JSON object and empty
    objects; any explicit null or non-numeric price field drops the response.
    """
    parsed = M.with_keys(_parsed(responses, "ticker"), TICKER_FIELDS)
    fields = {f: _ticker_number(M.field(f)) for f in TICKER_FIELDS}
    numbers = parsed.select(
        "response_id", "request_key", "fetched_at",
        (M.is_object() & (M.kind(F.col(M.PARSED)) != "OBJECT<>")).alias("_obj"),
        *[fields[f][0].alias(f) for f in TICKER_FIELDS])
    keep = F.col("_obj")
    for f in TICKER_FIELDS:
        keep = keep & F.col(f).isNotNull()
    return filter_computed(numbers, keep).select(
        "response_id", F.lit("ticker").alias("type"), F.col("request_key").alias("pair"),
        *TICKER_FIELDS, F.col("fetched_at").alias("timestamp"), F.lit(venue).alias("source"))


def flatten_activity_responses(responses: DataFrame) -> DataFrame:
    """One event row per array element of a 200 activity response.

    An element lacking ``id``, ``type``, ``actor.login``, ``repo.name`` or
    ``created_at`` gives no row; the rest of its response still does.
    """
    parsed = _parsed(responses, "activity")
    elements = parsed.select(
        "response_id", "fetched_at",
        F.posexplode(F.expr(f"try_variant_get({M.PARSED}, '$', 'array<variant>')"))
        .alias("position", "_e"))
    paths = {"id": "$.id", "type": "$.type", "actor": "$.actor.login", "repo": "$.repo.name",
             "created_at": "$.created_at"}
    picked = elements.select("response_id", "position", "fetched_at",
                             *[M.at(p, "_e").alias(f"_{k}") for k, p in paths.items()])
    has_all = F.lit(True)
    for k in paths:
        has_all = has_all & F.col(f"_{k}").isNotNull()
    return filter_computed(picked, has_all).select(
        "response_id", F.col("position").cast("int").alias("position"),
        *[M.text(F.col(f"_{k}")).alias(k) for k in ("id", "type", "actor", "repo")],
        M.text(F.col("_created_at")).try_cast("timestamp_ntz").alias("created_at"),
        F.col("fetched_at").alias("timestamp"))


def flatten_weather_responses(responses: DataFrame) -> DataFrame:
    """One observation per good weather response; conditions from the first array element."""
    parsed = _parsed(responses, "weather")
    paths = {"temperature": "$.main.temp", "humidity": "$.main.humidity",
             "pressure": "$.main.pressure", "weather": "$.weather[0].main",
             "description": "$.weather[0].description", "wind_speed": "$.wind.speed"}
    picked = parsed.select("response_id", "request_key", "fetched_at",
                           M.is_object().alias("_obj"),
                           *[M.at(p).alias(f"_{k}") for k, p in paths.items()])
    keep = F.col("_obj")
    for k in paths:
        keep = keep & F.col(f"_{k}").isNotNull()

    def num(k):
        return F.try_variant_get(F.col(f"_{k}"), "$", "double").alias(k)

    return filter_computed(picked, keep).select(
        "response_id", F.col("request_key").alias("city"),
        num("temperature"), num("humidity"), num("pressure"),
        M.text(F.col("_weather")).alias("weather"),
        M.text(F.col("_description")).alias("description"),
        num("wind_speed"), F.col("fetched_at").alias("timestamp"))


def activity_messages_from_events(events: DataFrame) -> DataFrame:
    """Flat activity events as JSON messages for the activity topic."""
    fields = [(k, F.col(k)) for k in ("id", "type", "actor", "repo", "created_at", "timestamp")]
    return events.select(F.lit("github_events").alias("topic"), M.encode_rows(events, fields)
                         .alias("value"))
