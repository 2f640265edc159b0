"""Stream sources, per-batch durable writes and run control shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedworks.sources import versions

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def table_stream(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they are added.

    ``path`` may be a folder of Parquet files (an append-only table) or one
    Parquet file, which is then streamed from its folder with a file-name
    filter.  The schema is explicit, as streaming sources require.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not versions.is_folder(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _complete_attempts(spark: SparkSession, path: str, batch: str = "*") -> list[str]:
    """Folders of the finished writes (those with Spark's ``_SUCCESS`` marker) of one or all batches."""
    return versions.parents(spark, f"{path}/{BATCH_COLUMN}={batch}/{ATTEMPT_COLUMN}=*/_SUCCESS")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch exactly once.

    Every attempt writes to a folder of its own, and only a finished attempt
    counts.  A replayed batch that has one is skipped; what a failed attempt
    left behind is never read, so nothing has to be deleted.
    """
    if not _complete_attempts(df.sparkSession, path, str(batch_id)):
        df.write.parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}=a{uuid.uuid4().hex[:12]}")


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Read the batches stored so far (only those before ``before`` if given); None if there are none."""
    folders = _complete_attempts(spark, path)
    if not folders:
        return None
    df = spark.read.option("basePath", path).parquet(*folders).drop(ATTEMPT_COLUMN)
    return df if before is None else df.filter(F.col(BATCH_COLUMN) < before)


def run_available(query_builder) -> None:
    """Start a query built with ``trigger(availableNow=True)`` and wait until it has read all input.

    However long that takes, the caller never sees a partial result; a failed query raises.
    """
    query: StreamingQuery = query_builder.start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
