"""Operational-database reads and writes over JDBC.

Requires the database's JDBC driver on the classpath; nothing here opens a
connection until an action runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
              predicate: str | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table (or a column subset and predicate) from the operational database.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection
    streaming the whole table.  Timestamps without zone are read as
    TIMESTAMP_NTZ.
    """
    select = ", ".join(f'"{c}"' for c in columns) if columns else "*"
    query = f"SELECT {select} FROM {table}"
    if predicate:
        query += f" WHERE {predicate}"
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS src").option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to a database table in batched inserts, one connection per partition."""
    writer = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
