"""Lake copies of the raw tables: staging layouts, ordered snapshots, exports, migrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks import schemas

from feedworks.sources import versions

LAKE_SOURCE = "postgres_stream"
TICK_PRICES = ("last", "bid", "ask", "high", "low", "volume")


def lake_staging_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Raw ticks with prices as doubles and every row marked as from the operational store."""
    return raw_ticks.select("id", "type", "pair", *[F.col(c).cast("double").alias(c)
                                                    for c in TICK_PRICES],
                            "timestamp", F.lit(LAKE_SOURCE).alias("source"))


def lake_staging_activity(raw_events: DataFrame) -> DataFrame:
    """Raw activity with the event id kept as text."""
    return raw_events.select(F.col("id").cast("string").alias("id"), "event_type", "actor", "repo",
                             "created_at", "timestamp", F.lit(LAKE_SOURCE).alias("source"))


def lake_staging_weather(raw_obs: DataFrame) -> DataFrame:
    """Raw weather in the reduced lake layout, temperature as a double."""
    return raw_obs.select("id", "city", F.col("temperature").cast("double").alias("temperature"),
                          "humidity", "description", "timestamp", F.lit(LAKE_SOURCE).alias("source"))


STAGING = {"ticks": lake_staging_ticks, "activity": lake_staging_activity,
           "weather": lake_staging_weather}

SNAPSHOT_COLUMNS = {
    "ticks": ["id", "type", "pair", "last", "bid", "ask", "high", "low", "volume", "timestamp",
              "source"],
    "activity": ["id", "event_type", "actor", "repo", "created_at", "timestamp"],
    "weather": ["id", "city", "temperature", "humidity", "description", "timestamp"],
}


def snapshot_to_lake(raw: DataFrame, feed: str, path: str, files: int | None = None) -> int:
    """Replace the lake snapshot at ``path`` with the whole table in poll-time order.

    The snapshot is written as a new version under ``path`` (see
    :mod:`feedworks.sources.versions`); it becomes current once complete and
    earlier versions are kept.  Rows are range-partitioned on
    ``(timestamp NULLS LAST, id)`` and sorted inside each file, so files in
    name order hold ascending poll times.  Empty input leaves the current
    snapshot as it is and returns 0; otherwise the row count is observed
    during the write (no second pass).
    """
    cols = SNAPSHOT_COLUMNS[feed]
    df = raw.select(*cols)
    if df.isEmpty():
        return 0
    n = files or max(1, df.sparkSession.sparkContext.defaultParallelism)
    order = [F.col("timestamp").asc_nulls_last(), F.col("id").asc_nulls_last()]
    obs = Observation(f"snapshot_{feed}")
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .observe(obs, F.count(F.lit(1)).alias("rows")))
    versions.write_version(ordered, path)
    return int(obs.get["rows"])


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The current snapshot under ``path`` (None before the first one)."""
    return versions.read_latest(spark, path)


def parquet_export(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the new current version of the export at ``path``; return it scanned back."""
    target = versions.write_version(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def migrate_layout(df: DataFrame, target: StructType, renames: dict[str, str] | None = None,
                   defaults: dict[str, Column | object] | None = None) -> DataFrame:
    """Rewrite rows of an earlier layout into the ``target`` layout.

    Columns are renamed (``old -> new``), then each target column is taken
    from ``defaults`` when given there (a literal or an expression over the
    renamed columns), else from the column of the same name, else NULL; all
    are cast to the target types and put in target order.  Rows are never
    dropped, so the result can be ``unionByName``-ed with current rows.
    """
    renamed = df
    for old, new in (renames or {}).items():
        renamed = renamed.withColumnRenamed(old, new)
    defaults = defaults or {}
    columns = []
    for f in target.fields:
        if f.name in defaults:
            value = defaults[f.name]
            expr = value if isinstance(value, Column) else F.lit(value)
        elif f.name in renamed.columns:
            expr = F.col(f.name)
        else:
            expr = F.lit(None)
        columns.append(expr.cast(f.dataType).alias(f.name))
    return renamed.select(*columns)


def migrate_tick_layout(old_ticks: DataFrame, ticks: DataFrame) -> DataFrame:
    """Ticks of the earlier ``coin, price`` layout in the current layout, plus current ticks.

    Old rows become legacy ticks: the coin is the pair, the five prices copy
    ``price``, volume is 0 and a missing source becomes 'legacy'.  Coin text
    is kept as stored.
    """
    price = F.col("price")
    old = migrate_layout(old_ticks, schemas.TICKS, renames={"coin": "pair"}, defaults={
        "type": "legacy", "last": price, "bid": price, "ask": price, "high": price, "low": price,
        "volume": 0, "source": F.coalesce(F.col("source"), F.lit("legacy"))})
    return old.unionByName(ticks.select(*old.columns))


def write_migrated(spark: SparkSession, old_ticks: DataFrame, ticks: DataFrame, path: str) -> DataFrame:
    """Write the migrated table to a new location (the old one stays readable)."""
    migrate_tick_layout(old_ticks, ticks).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


#: Sources that stamp local time, and how many hours it is ahead of UTC.
LOCAL_TIME_SOURCES = {"kestrel-ex": 9}


def repair_tick_history(history: DataFrame, hours_ahead: dict[str, int] | None = None) -> DataFrame:
    """Ticks with every stamp in UTC and each re-sent tick kept once, with its number of ``copies``.

    Copies agree in all columns but id and insert time once their stamps are in UTC; the
    first one stored stays.  Ticks without a timestamp cannot be told to be copies and
    all stay; they skip the grouping, where they would meet under few keys.
    """
    stamp = F.col("timestamp")
    for source, hours in (LOCAL_TIME_SOURCES if hours_ahead is None else hours_ahead).items():
        stamp = F.when(F.col("source").eqNullSafe(source), F.col("timestamp") - F.make_dt_interval(hours=F.lit(hours))).otherwise(stamp)
    rows = history.withColumn("timestamp", stamp)
    content = [name for name in rows.columns if name not in ("id", "created_at")]
    once = (rows.filter(F.col("timestamp").isNotNull()).groupBy(*content)
            .agg(F.min(F.struct("created_at", "id")).alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("first.id", *content, "first.created_at", "copies"))
    return once.unionByName(rows.filter(F.col("timestamp").isNull()).withColumn("copies", F.lit(1).cast("bigint")))


INSERT_TIME = {"ticks": "created_at", "weather": "created_at", "activity": "ingested_at"}


def append_raw(df: DataFrame, feed: str, path: str, inserted_at=None) -> None:
    """Append validated rows to a raw table, stamping the insert time.

    The table is Parquet partitioned by insert date, so time-bounded readers
    prune whole folders.  ``inserted_at`` defaults to the current time.
    """
    stamp = (F.current_timestamp().cast("timestamp_ntz") if inserted_at is None
             else F.lit(inserted_at).cast("timestamp_ntz"))
    column = INSERT_TIME[feed]
    (df.withColumn(column, stamp).withColumn("insert_date", F.to_date(column))
     .write.mode("append").partitionBy("insert_date").parquet(path))
