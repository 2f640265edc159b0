"""Where jobs put what they write: exports, headline metrics, quarantine, cursors, sinks.

All locations sit under ``<work root>/outputs`` (the session's shared work
folder, see :func:`feedworks.session.work_root`) and are stable across runs,
so appends can be made idempotent and exports are replaced in place.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import session as S
from feedworks.sources import versions


def location(spark: SparkSession, *parts: str) -> str:
    return "/".join([S.work_root(spark), "outputs", *parts])


def export_report(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish a new version of a report's Parquet export and return it as exported."""
    target = versions.write_version(df, location(spark, "reports", name))
    return spark.read.schema(df.schema).parquet(target)


def write_headlines(spark: SparkSession, report: str, metrics: DataFrame) -> None:
    """Record a report's one-row headline metrics as the report's newest headline version."""
    versions.write_version(metrics, location(spark, "headlines", report))


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows to a metrics or raw table kept in the outputs folder."""
    df.write.mode("append").parquet(location(spark, "tables", table))


def read_table_or_none(spark: SparkSession, table: str) -> DataFrame | None:
    """The table written under ``outputs/tables``, or None before its first write."""
    path = location(spark, "tables", table)
    return spark.read.parquet(path) if versions.exists(spark, path) else None


def key_of(path: str) -> str:
    """A short stable folder name for a source location."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Publish a new current version of a table and return it as written."""
    target = versions.write_version(df, location(spark, "tables", table))
    return spark.read.schema(df.schema).parquet(target)


def publish_to_topic(spark: SparkSession, messages: DataFrame, topic: str) -> None:
    """Write JSON message text to the topic's text sink (one new file set per run)."""
    target = versions.new_version(location(spark, "topics", topic))
    messages.select("value").write.mode("errorifexists").text(target)


def save_cursor(spark: SparkSession, feed: str, cursor: datetime) -> None:
    """Persist the replication cursor of one feed as its newest version."""
    versions.write_version(
        spark.createDataFrame([(feed, cursor)], "feed string, cursor timestamp_ntz"),
        location(spark, "cursors", feed))


def load_cursor(spark: SparkSession, feed: str) -> datetime | None:
    current = versions.read_latest(spark, location(spark, "cursors", feed))
    row = None if current is None else current.first()
    return None if row is None else row["cursor"]


def as_messages(df: DataFrame, fields) -> DataFrame:
    from feedworks.sources.messages import encode_rows
    return df.select(encode_rows(df, [(k, F.col(k)) for k in fields]).alias("value"))
