"""Routing and validation of broker messages into raw-table rows.

Each ``*_messages`` function takes decoded messages (see
:func:`feedworks.sources.messages.decode_topic`) and returns one row per
message with the raw-table columns and ``reason``: NULL for an accepted
message, else the first failed check in the order

``malformed, not_object, unroutable, missing_key, null_id, bad_value, too_long``.

Accepted and rejected rows come from the same single pass over the messages,
so every message ends up in exactly one of the two outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators.joins import BROADCAST_ROW_LIMIT
from feedworks.operators.parallel import filter_computed
from feedworks.sources import messages as M

REASONS = ("malformed", "not_object", "unroutable", "missing_key", "null_id", "bad_value",
           "too_long")


def _first_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _any(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _too_long(values: dict[str, Column], limits: dict[str, int]) -> Column:
    return _any([F.length(values[k]) > n for k, n in limits.items() if k in values])


TICK_PRICES = ("last", "bid", "ask", "high", "low", "volume")
TICK_COLUMNS = ["type", "pair", "last", "bid", "ask", "high", "low", "volume", "timestamp", "source"]
TICK_KEYS = ("type", "pair", *TICK_PRICES, "timestamp", "source", "coin", "price")


def _checked(decoded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decoded messages with one VARIANT column per key and the object flag."""
    return M.with_keys(decoded, keys).withColumn("_obj", M.is_object())


def tick_messages(decoded: DataFrame) -> DataFrame:
    """Route tick messages: ticker objects pass, ``{coin, price}`` objects become legacy rows.

    A ticker keeps absent keys as NULL.  A legacy object copies ``price`` into
    the five prices, sets volume 0, keeps its ``timestamp`` or NULL and its
    ``source`` or 'legacy' when the key is absent.  Numbers (JSON numbers or
    numeric text) become ``DECIMAL(20,8)`` rounded half away from zero.
    """
    f = M.field
    step = _checked(decoded, TICK_KEYS)
    prices = {k: M.numeric_value(f(k), "decimal(20,8)") for k in (*TICK_PRICES, "price")}
    ts, ts_bad = M.timestamp_value(f("timestamp"))
    step = step.select(
        "partition", "offset", "value", M.PARSED, "_obj",
        F.coalesce(M.text(f("type")) == "ticker", F.lit(False)).alias("_ticker"),
        (M.present(f("coin")) & M.present(f("price"))).alias("_coin_price"),
        M.text(f("type")).alias("_type"), M.text(f("pair")).alias("_pair"),
        M.text(f("coin")).alias("_coin"), M.text(f("source")).alias("_source"),
        M.present(f("source")).alias("_has_source"),
        *[prices[k][0].alias(f"_{k}") for k in prices],
        *[prices[k][1].alias(f"_{k}_bad") for k in prices],
        ts.alias("_ts"), ts_bad.alias("_ts_bad"))
    c = F.col
    is_ticker = c("_ticker")
    is_legacy = ~is_ticker & c("_coin_price")

    def pick(ticker: Column, legacy: Column) -> Column:
        return F.when(is_ticker, ticker).when(is_legacy, legacy)

    routed = step.select(
        "partition", "offset", "value", M.PARSED, "_obj", is_ticker.alias("_is_ticker"),
        is_legacy.alias("_is_legacy"),
        pick(c("_type"), F.lit("legacy")).alias("type"),
        pick(c("_pair"), c("_coin")).alias("pair"),
        *[pick(c(f"_{k}"), c("_price")).alias(k) for k in ("last", "bid", "ask", "high", "low")],
        pick(c("_volume"), F.lit(0).cast("decimal(20,8)")).alias("volume"),
        c("_ts").alias("timestamp"),
        pick(c("_source"), F.when(c("_has_source"), c("_source")).otherwise(F.lit("legacy")))
        .alias("source"),
        F.when(is_ticker, _any([c(f"_{k}_bad") for k in TICK_PRICES] + [c("_ts_bad")]))
        .otherwise(c("_price_bad") | c("_ts_bad")).alias("_bad"))
    reason = _first_reason([
        ("malformed", c(M.PARSED).isNull()),
        ("not_object", ~c("_obj")),
        ("unroutable", ~c("_is_ticker") & ~c("_is_legacy")),
        ("bad_value", c("_bad")),
        ("too_long", _too_long({k: c(k) for k in TICK_COLUMNS}, schemas.TICK_TEXT_LIMITS)),
    ])
    return routed.select("partition", "offset", "value", *TICK_COLUMNS, reason.alias("reason"))


ACTIVITY_KEYS = ("id", "type", "actor", "repo", "created_at", "timestamp")
ACTIVITY_COLUMNS = ["id", "event_type", "actor", "repo", "created_at", "timestamp"]


def activity_messages(decoded: DataFrame) -> DataFrame:
    """Validate activity messages: all six keys, a non-NULL id, date-times, text lengths."""
    f = M.field
    step = _checked(decoded, ACTIVITY_KEYS)
    created, created_bad = M.timestamp_value(f("created_at"))
    polled, polled_bad = M.timestamp_value(f("timestamp"))
    step = step.select(
        "partition", "offset", "value", M.PARSED, "_obj",
        _any([~M.present(f(k)) for k in ACTIVITY_KEYS]).alias("_missing"),
        M.text(f("id")).alias("id"), M.text(f("type")).alias("event_type"),
        M.text(f("actor")).alias("actor"), M.text(f("repo")).alias("repo"),
        created.alias("created_at"), polled.alias("timestamp"),
        (created_bad | polled_bad).alias("_bad"))
    c = F.col
    lengths = {"id": c("id"), "type": c("event_type"), "actor": c("actor"), "repo": c("repo")}
    reason = _first_reason([
        ("malformed", c(M.PARSED).isNull()),
        ("not_object", ~c("_obj")),
        ("missing_key", c("_missing")),
        ("null_id", c("id").isNull()),
        ("bad_value", c("_bad")),
        ("too_long", _too_long(lengths, schemas.ACTIVITY_TEXT_LIMITS)),
    ])
    return step.select("partition", "offset", "value", *ACTIVITY_COLUMNS, reason.alias("reason"))


WEATHER_KEYS = ("city", "temperature", "humidity", "pressure", "weather", "description",
                "wind_speed", "timestamp")
WEATHER_COLUMNS = ["city", "temperature", "humidity", "pressure", "weather", "description",
                   "wind_speed", "timestamp"]


def weather_messages(decoded: DataFrame) -> DataFrame:
    """Validate weather messages: all eight keys, convertible numbers, date-time, lengths.

    Temperature and wind speed become ``DECIMAL(5,2)``, humidity and pressure
    ``INT``, each rounded half away from zero; overflow rejects the message.
    """
    f = M.field
    step = _checked(decoded, WEATHER_KEYS)
    temp, temp_bad = M.numeric_value(f("temperature"), "decimal(5,2)")
    wind, wind_bad = M.numeric_value(f("wind_speed"), "decimal(5,2)")
    hum, hum_bad = M.rounded_int(f("humidity"))
    pres, pres_bad = M.rounded_int(f("pressure"))
    ts, ts_bad = M.timestamp_value(f("timestamp"))
    step = step.select(
        "partition", "offset", "value", M.PARSED, "_obj",
        _any([~M.present(f(k)) for k in WEATHER_KEYS]).alias("_missing"),
        M.text(f("city")).alias("city"), temp.alias("temperature"), hum.alias("humidity"),
        pres.alias("pressure"), M.text(f("weather")).alias("weather"),
        M.text(f("description")).alias("description"), wind.alias("wind_speed"),
        ts.alias("timestamp"),
        _any([temp_bad, wind_bad, hum_bad, pres_bad, ts_bad]).alias("_bad"))
    c = F.col
    reason = _first_reason([
        ("malformed", c(M.PARSED).isNull()),
        ("not_object", ~c("_obj")),
        ("missing_key", c("_missing")),
        ("bad_value", c("_bad")),
        ("too_long", _too_long({k: c(k) for k in WEATHER_COLUMNS}, schemas.WEATHER_TEXT_LIMITS)),
    ])
    return step.select("partition", "offset", "value", *WEATHER_COLUMNS, reason.alias("reason"))


VALIDATORS = {
    schemas.TICK_TOPIC: tick_messages,
    schemas.ACTIVITY_TOPIC: activity_messages,
    schemas.WEATHER_TOPIC: weather_messages,
}


def accepted(validated: DataFrame) -> DataFrame:
    return filter_computed(validated, F.col("reason").isNull()).drop("reason", "value")


def rejected(validated: DataFrame, topic: str) -> DataFrame:
    return filter_computed(validated, F.col("reason").isNotNull()).select(
        F.lit(topic).alias("topic"), "partition", "offset", "value", "reason")


def reject_feed_messages(messages: DataFrame) -> DataFrame:
    """Every message of the three topics that ingestion refuses, with its first reason.

    Activity messages dropped as already stored or repeated are not rejects.
    """
    out = None
    for topic, validate in VALIDATORS.items():
        part = rejected(validate(M.decode_topic(messages, topic)), topic)
        out = part if out is None else out.unionByName(part)
    return out


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order`` values.

    Uses ``min`` over a struct led by the order columns: a hash aggregate
    with map-side partial aggregation, so a key repeated millions of times
    sends one candidate per map task rather than all its rows.
    """
    others = [c for c in rows.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    return (rows.groupBy(key).agg(F.min(packed).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in list(order) + others]))


def insert_if_absent(existing_keys: DataFrame, incoming: DataFrame, key: str,
                     order: Sequence[str], broadcast_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Idempotent insert: rows whose ``key`` is new, first write wins within the batch.

    NULL keys are never inserted.  The stored table is large and a batch is
    small, so when the batch's distinct keys fit ``broadcast_limit`` they are
    broadcast into a semi-join that only scans the stored keys (no shuffle of
    the stored table); the few keys found are then removed from the batch.
    Larger batches fall back to a shuffled anti-join.
    """
    fresh = incoming.filter(F.col(key).isNotNull())
    stored = existing_keys.select(key).filter(F.col(key).isNotNull())
    batch_keys = fresh.select(key).distinct()
    if batch_keys.count() <= broadcast_limit:
        seen = stored.join(F.broadcast(batch_keys), key, "left_semi").distinct()
        fresh = fresh.join(F.broadcast(seen), key, "left_anti")
    else:
        fresh = fresh.join(stored, key, "left_anti")
    return first_per_key(fresh, key, order)
