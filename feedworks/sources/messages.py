"""Broker messages: decoding values into JSON variants, and publishing rows as JSON.

A topic is any DataFrame with ``value`` (text or bytes) plus ``partition``
and ``offset``, e.g. ``spark.readStream.format("kafka")`` output or a landed
copy of it.  Values are parsed once into a VARIANT:
the parse keeps JSON numbers exact (as decimals) and tells a malformed text
(NULL) from valid JSON that is not an object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks.operators.parallel import spread

PARSED = "_v"
END_MARKER = "end of document"
#: Date and time of day as ISO 8601 writes them; Spark alone would also take a bare year.
DATE_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"
NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def decode_topic(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Select one topic (if given), keep one copy per message, parse ``value`` into ``_v``.

    A message is identified by ``(partition, offset)``; a landed topic may hold
    copies of one message (a re-delivery), which are the same message and
    yield one row.  The de-duplication shuffle also spreads the per-row JSON
    work over all tasks.
    """
    if topic is not None and "topic" in messages.columns:
        messages = messages.filter(F.col("topic") == topic)
    value = F.col("value")
    if dict(messages.dtypes).get("value") == "binary":
        value = value.cast("string")
    if not messages.isStreaming:
        keys = ["partition", "offset"] if {"partition", "offset"} <= set(messages.columns) else []
        messages = spread(messages, *keys)
        if keys:
            messages = messages.dropDuplicates(keys)
    return with_json(messages.withColumn("value", value), "value")


def with_json(df: DataFrame, name: str) -> DataFrame:
    """Add ``_v``, the JSON document in text column ``name``; NULL unless the whole text is one document.

    Spark's parser ignores what follows the first complete value.  The text is
    therefore parsed as the first of two array elements: the second, a marker,
    is only found in its place when the text holds exactly one document.  Of a
    repeated key the last value counts, which is a session setting in Spark.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = df.withColumn("_wrapped", F.try_parse_json(F.concat(F.lit("["), F.col(name), F.lit(f',"{END_MARKER}"]'))))
    ends = F.try_variant_get("_wrapped", "$[1]", "string") == END_MARKER
    whole = ends & F.expr("variant_get(_wrapped, '$[2]')").isNull()
    return wrapped.withColumn(PARSED, F.when(whole, F.expr("variant_get(_wrapped, '$[0]')"))).drop("_wrapped")


def read_kafka(spark, servers: str, topic: str, starting: str = "earliest"):
    """Stream a Kafka topic (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting)
            .option("failOnDataLoss", "false").load()
            .select("topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz")
                    .alias("timestamp"), F.col("value").cast("string").alias("value")))


# ------------------------------------------------------------ variant access
#
# Validation first extracts each top-level key once into its own VARIANT
# column (``with_keys``); the checks below then work on those small values.
# Navigating the whole document again for every check, inside CASE branches
# where Spark cannot share the work, costs many times more.


def key_column(key: str) -> str:
    return f"_k_{key}"


def with_keys(decoded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one VARIANT column per top-level key (SQL NULL when the key is absent)."""
    return decoded.select("*", *[F.expr(f"variant_get({PARSED}, '$.{k}')").alias(key_column(k))
                                 for k in keys])


def field(key: str) -> Column:
    return F.col(key_column(key))


def present(v: Column) -> Column:
    """True when the key exists, even with a JSON null value."""
    return v.isNotNull()


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def kind(v: Column) -> Column:
    """Variant type name (``OBJECT<...>``, ``STRING``, ``DECIMAL(p,s)``, ``BIGINT``, ...)."""
    return F.schema_of_variant(v)


def text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def is_object(v: Column | None = None) -> Column:
    v = F.col(PARSED) if v is None else v
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT<")), F.lit(False))


def numeric_value(v: Column, dtype: str) -> tuple[Column, Column]:
    """``(value, bad)`` for a number given as a JSON number or as numeric text.

    The conversion rounds half away from zero.  ``bad`` is true when the key
    holds something that is neither (boolean, object, array, junk text) or
    that overflows ``dtype``; an absent key or JSON null is not bad.
    """
    k = kind(v)
    numeric_or_text = k.startswith("DECIMAL") | k.isin(*NUMERIC_KINDS, "STRING")
    value = F.when(numeric_or_text, F.try_variant_get(v, "$", dtype))
    given = present(v) & ~is_json_null(v)
    return value, given & value.isNull()


def rounded_int(v: Column) -> tuple[Column, Column]:
    """``(value, bad)`` for an INT that may be given with a fraction (65.5 -> 66)."""
    dec, bad = numeric_value(v, "decimal(38,8)")
    value = F.round(dec, 0).try_cast("int")
    return value, bad | (dec.isNotNull() & value.isNull())


def timestamp_value(v: Column) -> tuple[Column, Column]:
    """``(value, bad)`` for ISO-8601 text; a zone suffix is ignored, not applied."""
    raw = text(v)
    value = F.when(raw.rlike(DATE_TIME), raw.try_cast("timestamp_ntz"))
    return value, raw.isNotNull() & value.isNull()


def at(path: str, v: str = PARSED) -> Column:
    """The variant at a nested ``path`` of column ``v``; SQL NULL when the path is absent."""
    return F.expr(f"variant_get({v}, '{path}')")


# ------------------------------------------------------------ publishing

JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def encode_rows(df: DataFrame, fields: Sequence[tuple[str, Column]]) -> Column:
    """JSON object text of the given ``(key, column)`` pairs; NULLs kept as JSON null."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields]), JSON_OPTIONS)


def publish_feed_messages(ticks: DataFrame, events: DataFrame, obs: DataFrame) -> DataFrame:
    """Rows of the three raw feeds as unkeyed JSON messages: ``topic, source_id, value``."""
    c = F.col
    tick_fields = [(k, c(k)) for k in ("type", "pair", "last", "bid", "ask", "high", "low",
                                       "volume", "timestamp", "source")]
    event_fields = [("id", c("id")), ("type", c("event_type")), ("actor", c("actor")),
                    ("repo", c("repo")), ("created_at", c("created_at")),
                    ("timestamp", c("timestamp"))]
    obs_fields = [(k, c(k)) for k in ("city", "temperature", "humidity", "pressure", "weather",
                                      "description", "wind_speed", "timestamp")]
    parts = [(ticks, schemas.TICK_TOPIC, tick_fields), (events, schemas.ACTIVITY_TOPIC, event_fields),
             (obs, schemas.WEATHER_TOPIC, obs_fields)]
    out = None
    for df, topic, fields in parts:
        part = df.select(F.lit(topic).alias("topic"), c("id").cast("string").alias("source_id"),
                         encode_rows(df, fields).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def write_topic(messages: DataFrame, servers: str | None, path: str | None = None):
    """Write ``topic, value`` rows to Kafka, or append text files per topic when no broker is given."""
    if servers:
        (messages.select("topic", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).save())
    elif path:
        messages.select("topic", "value").write.mode("append").partitionBy("topic").text(path)
