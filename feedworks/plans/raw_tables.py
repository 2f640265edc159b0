"""Raw tables that grow as messages arrive, and staging views that always show their newest rows.

``raw.ticks`` and ``raw.dev_events`` are views over the stored table and a table of
rows added since. Nothing is copied: the staging views and the marts read through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import schemas
from feedworks import session as S
from feedworks.operators import activity as A
from feedworks.operators import ingest as I
from feedworks.operators import market as M
from feedworks.plans import serving
from feedworks.sources import messages as MSG
from feedworks.sources import tables as T
from feedworks.sources import versions
from feedworks.streaming.common import run_available, table_stream
from feedworks.streaming.ingest import INSERT_TIME, message_id

#: The raw table that each topic feeds.
FED = {schemas.TICK_TOPIC: "ticks", schemas.ACTIVITY_TOPIC: "dev_events"}
REJECTED = "message string, topic string, partition int, offset bigint, value string, reason string"
#: Ids of added ticks start here, above those of the stored table.
ADDED_IDS = 1 << 60


def _added_rows(spark: SparkSession, data_dir: str, name: str, schema) -> str:
    """The folder of rows added to a table of ``data_dir``, which holds an empty file at first."""
    path = S.job_folder(spark, f"raw/{name}", data_dir)
    if not versions.exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return path


def open_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Define ``raw.ticks``, ``raw.dev_events``, ``raw.rejected_messages`` and the staging views.

    Returns the folders to append rows to. The views list the files anew for every query,
    so they also show what other sessions and streams have added.
    """
    serving.ensure_namespace(spark, "raw")
    added = {name: _added_rows(spark, data_dir, name, schemas.TABLES[name]) for name in FED.values()}
    for name, path in added.items():
        columns = ", ".join(f"`{c}`" for c in schemas.TABLES[name].names)
        spark.sql(f"CREATE OR REPLACE VIEW raw.{name} AS SELECT {columns} FROM parquet.`{T.table_path(data_dir, name)}` "
                  f"UNION ALL SELECT {columns} FROM parquet.`{path}`")
    serving.publish_staging(spark, "raw.ticks", "raw.dev_events")
    added["rejected_messages"] = _added_rows(spark, data_dir, "rejected_messages", REJECTED)
    spark.sql(f"CREATE OR REPLACE VIEW raw.rejected_messages AS SELECT * FROM parquet.`{added['rejected_messages']}`")
    return added


def _append_new(rows: DataFrame, known: DataFrame, path: str, key: str) -> None:
    """Append the rows whose key is not known yet, so that a repeated batch adds nothing."""
    fresh = I.insert_if_absent(known, rows, key, ("partition", "offset"))
    fresh.select(rows.sparkSession.read.parquet(path).columns).write.mode("append").parquet(path)


def store_messages(spark: SparkSession, batch: DataFrame, topic: str, added: dict[str, str]) -> None:
    """Append a batch's accepted messages to their raw table and the refused ones to the quarantine."""
    name = FED[topic]
    validated = I.VALIDATORS[topic](MSG.decode_topic(batch.filter(F.col("topic") == topic), topic)).persist()
    try:
        good = I.accepted(validated).withColumn(INSERT_TIME[topic], F.current_timestamp().cast("timestamp_ntz"))
        known = spark.table(f"raw.{name}")
        if topic == schemas.TICK_TOPIC:
            good = good.withColumn("id", message_id() + F.lit(ADDED_IDS))
            known = known.filter(F.col("id") >= ADDED_IDS)
        _append_new(good, known.select("id"), added[name], "id")
        refused = I.rejected(validated, topic).withColumn("message", F.concat_ws(":", "topic", "partition", "offset"))
        _append_new(refused, spark.table("raw.rejected_messages"), added["rejected_messages"], "message")
    finally:
        validated.unpersist()


def ingest_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the messages that arrived since the last run, then rebuild both marts over all stored rows.

    Returns one row per mart row: mart, subject (pair or actor), period, records and
    avg_price. A run without new messages stores nothing and returns the same rows.
    """
    added = open_raw_tables(spark, data_dir)
    messages = table_stream(spark, T.table_path(data_dir, "feed_messages"), schemas.TABLES["feed_messages"])
    checkpoints = S.job_folder(spark, "ingest_to_marts", data_dir)
    for topic in FED:
        def each(batch: DataFrame, batch_id: int, topic=topic) -> None:
            store_messages(batch.sparkSession, batch, topic, added)

        run_available(messages.writeStream.foreachBatch(each).trigger(availableNow=True)
                      .option("checkpointLocation", f"{checkpoints}/{topic}"))
    serving.publish_table(spark, M.hourly_market_analytics(M.hourly_prices(spark.table("raw.ticks"))), "marts", "crypto_analytics")
    serving.publish_table(spark, A.developer_activity(spark.table("public.stg_github_events")), "marts", "developer_activity")
    market = spark.table("marts.crypto_analytics").select(
        F.lit("crypto_analytics").alias("mart"), F.col("pair").alias("subject"), F.col("hour").alias("period"),
        F.col("data_points").alias("records"), "avg_price")
    activity = spark.table("marts.developer_activity").select(
        F.lit("developer_activity").alias("mart"), F.col("actor").alias("subject"),
        F.col("activity_date").cast("timestamp_ntz").alias("period"), F.col("total_events").alias("records"),
        F.lit(None).cast("double").alias("avg_price"))
    return market.unionByName(activity)
