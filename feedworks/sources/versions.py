"""Versioned folders: replace a dataset by adding a newer version, never by deleting.

A dataset at ``path`` is a set of ``version-<UTC time>-<id>`` subfolders; the
newest complete one (with Spark's ``_SUCCESS`` marker) is current.  Writers
add a version and readers pick the newest, so a reader never sees a
half-written dataset and nothing earlier is removed.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def parents(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that hold the files matching a path pattern."""
    fs, hpath = _fs(spark, pattern)
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(hpath) or [])


def new_version(path: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/{PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest(spark: SparkSession, path: str) -> str | None:
    """The newest complete version folder under ``path``, or None."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(hpath)
                    if s.isDirectory() and s.getPath().getName().startswith(PREFIX)), reverse=True)
    for name in names:
        candidate = f"{path.rstrip('/')}/{name}"
        if exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version under ``path`` and return the version folder."""
    target = new_version(path)
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    current = latest(spark, path)
    if current is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(current)
