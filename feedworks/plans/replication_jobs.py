"""Replication of new rows into lake staging, each run going on from the cursor that the last one saved."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import session as S
from feedworks.functions import scalars as X
from feedworks.operators.parallel import deal
from feedworks.operators.replication import incremental_extract
from feedworks.sources import lake as L
from feedworks.sources import tables as T
from feedworks.sources import versions

#: Per feed: its raw table, the column that tells when a row was inserted, and its staging layout.
FEEDS = {"crypto": ("ticks", "created_at", L.lake_staging_ticks),
         "github": ("dev_events", "ingested_at", L.lake_staging_activity),
         "weather": ("weather_obs", "created_at", L.lake_staging_weather)}
FIRST_LOOKBACK = timedelta(minutes=5)


def save_start(spark: SparkSession, folder: str, cursor: datetime) -> None:
    """Save the cursor from which the first run of a feed copies."""
    versions.write_version(spark.createDataFrame([(cursor,)], "new_cursor timestamp_ntz"), f"{folder}/start")


def saved_cursor(spark: SparkSession, folder: str) -> datetime | None:
    """The cursor of the newest finished batch, else the start cursor, else None."""
    for part in ("rows", "start"):
        batch = versions.read_latest(spark, f"{folder}/{part}")
        if batch is not None:
            return batch.select("new_cursor").first()["new_cursor"]
    return None


def copy_new_rows(raw: DataFrame, inserted: str, staging, folder: str, run_at: datetime) -> None:
    """Append the rows inserted by ``run_at`` and stamped after the saved cursor to the feed's staging table.

    A batch holds its rows and the new cursor and counts once it is complete, so a run
    that fails midway neither loses nor repeats rows. Without new rows the cursor stays.
    """
    spark = raw.sparkSession
    cursor = saved_cursor(spark, folder)
    if cursor is None:
        cursor = run_at - FIRST_LOOKBACK
        save_start(spark, folder, cursor)
    rows, newest = incremental_extract(raw.filter(F.col(inserted) <= X.ts_literal(run_at)), cursor, staging)
    if newest > cursor:
        versions.write_version(rows.withColumn("run_at", X.ts_literal(run_at)), f"{folder}/rows")


def staged_rows(spark: SparkSession, folder: str, part: str = "rows") -> DataFrame | None:
    """All rows of the finished batches, or of the finished repairs (``repaired``); None before the first."""
    batches = versions.parents(spark, f"{folder}/{part}/{versions.PREFIX}*/_SUCCESS")
    return spark.read.parquet(*batches) if batches else None


def add_missed_rows(raw: DataFrame, inserted: str, staging, folder: str, runs: Sequence[datetime]) -> None:
    """Append to the feed's staging table every row that the replication runs at ``runs`` saw but never copied.

    These are rows without a timestamp and rows stamped at or before the cursor when
    they came in. ``missed_at`` is the first run that saw the row. Cursors stay as they
    are, and a repeated repair finds nothing to add.
    """
    spark = raw.sparkSession
    total = raw.count()
    missing = deal(raw, total, "id")
    for part in ("rows", "repaired"):
        known = staged_rows(spark, folder, part)
        if known is not None:
            # Sorted parts of both sides, since a table of all known ids would have to fit in every task.
            missing = missing.join(deal(known.select("id"), total, "id").hint("merge"), "id", "left_anti")
    added, before = None, F.lit(True)
    for run in map(X.ts_literal, sorted(runs)):
        rows = staging(missing.filter(before & (F.col(inserted) <= run))).withColumn("missed_at", run)
        added, before = rows if added is None else added.union(rows), F.col(inserted) > run
    if not added.isEmpty():
        versions.write_version(added, f"{folder}/repaired")


#: Start cursor and times of the daily runs.
START = datetime(2026, 8, 2, 23, 55)
RUNS = (datetime(2026, 10, 30), datetime(2026, 10, 31), datetime(2026, 11, 1))


def _replicate(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Copy the new rows of all feeds in the daily runs; the folder of each feed."""
    root = S.run_folder(spark, name)
    for feed, (table, inserted, staging) in FEEDS.items():
        save_start(spark, f"{root}/{feed}", START)
        for run_at in RUNS:
            copy_new_rows(T.read_table(spark, data_dir, table), inserted, staging, f"{root}/{feed}", run_at)
    return {feed: f"{root}/{feed}" for feed in FEEDS}


def _of_feeds(spark: SparkSession, folders: dict[str, str], part: str, *times: str) -> DataFrame:
    """Feed, id, timestamp and the given time columns of the staged rows of all feeds."""
    out = spark.createDataFrame([], ", ".join(["feed string, id string", *[f"{name} timestamp_ntz" for name in ("timestamp", *times)]]))
    for feed, folder in folders.items():
        rows = staged_rows(spark, folder, part)
        if rows is not None:
            out = out.union(rows.select(F.lit(feed), F.col("id").cast("string"), "timestamp", *times))
    return out


def replicate_from_saved_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rows of all feeds copied to lake staging in three daily runs, each from the last one's cursors."""
    return _of_feeds(spark, _replicate(spark, data_dir, "replicate_from_saved_cursors"), "rows", "run_at", "new_cursor")


def repair_lake_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the three daily runs never copied to lake staging, late ones above all, added to it."""
    folders = _replicate(spark, data_dir, "repair_lake_staging")
    for feed, (table, inserted, staging) in FEEDS.items():
        add_missed_rows(T.read_table(spark, data_dir, table), inserted, staging, folders[feed], RUNS)
    return _of_feeds(spark, folders, "repaired", "missed_at")
