"""Read the raw feed tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one raw table stored as Parquet under ``base``.

    The schema is given, not inferred, so a missing or retyped column fails at
    plan time instead of silently changing results.  Column pruning and filter
    pushdown reach the Parquet scan through Catalyst.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ticks")


def old_ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "old_ticks")


def dev_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dev_events")


def weather_obs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weather_obs")


def feed_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def api_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")
