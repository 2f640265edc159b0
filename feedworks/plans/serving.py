"""Serving layer: mart tables, published views and SQL functions, scheduled exports.

Every published object is written to a new versioned folder first and then
swapped in with one catalog statement (``ALTER TABLE ... SET LOCATION`` or
``CREATE OR REPLACE VIEW``), so readers see the old or the new version,
never a half-written one.  Earlier versions stay where they are.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedworks import session as S
from feedworks.operators import activity as A
from feedworks.operators import market as M
from feedworks.operators import reports as P
from feedworks.sources import tables as T
from feedworks.sources import versions


def _version_path(spark: SparkSession, namespace: str, name: str) -> str:
    return f"{S.work_root(spark)}/catalog/{namespace}/{name}/v-{uuid.uuid4().hex[:12]}"


def _write_counted(df: DataFrame, path: str) -> int:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if absent, located under the shared work folder."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` "
              f"LOCATION '{S.work_root(spark)}/catalog/{namespace}.db'")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def publish_table(spark: SparkSession, df: DataFrame, namespace: str, name: str) -> int:
    """Write ``df`` as a new version of table ``namespace.name`` and swap it in."""
    path = _version_path(spark, namespace, name)
    rows = _write_counted(df, path)
    ensure_namespace(spark, namespace)
    full = _quote(f"{namespace}.{name}")
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    return rows


def publish_view(spark: SparkSession, df: DataFrame, namespace: str, name: str) -> int:
    """Write ``df`` as a new version and point view ``namespace.name`` at it."""
    path = _version_path(spark, namespace, name)
    rows = _write_counted(df, path)
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(namespace + '.' + name)} AS "
              f"SELECT * FROM parquet.`{path}`")
    return rows


#: Staged ticks as SQL, so that a view can follow its table. The jobs compute the same rows with windows in blocks.
STAGED_TICKS_VIEW = """
CREATE OR REPLACE VIEW public.stg_crypto_prices AS
SELECT id, type, pair, last AS price, bid, ask, high, low, volume, timestamp, source,
       year(timestamp) AS year, month(timestamp) AS month, day(timestamp) AS day, ask - bid AS spread,
       CASE WHEN bid > 0 THEN CAST(ask - bid AS DOUBLE) / CAST(bid AS DOUBLE) * 100 ELSE 0D END AS spread_percentage,
       try_divide(CAST(sum(last) OVER last_20 AS DOUBLE), count(last) OVER last_20) AS ma_20,
       try_divide(CAST(sum(last) OVER last_50 AS DOUBLE), count(last) OVER last_50) AS ma_50,
       high - low AS daily_range,
       try_divide(CAST(sum(last * CAST(floor(volume) AS DECIMAL(12, 0))) OVER so_far AS DOUBLE)
                  + CAST(sum(last * CAST(volume - floor(volume) AS DECIMAL(9, 8))) OVER so_far AS DOUBLE),
                  CAST(sum(volume) OVER so_far AS DOUBLE)) AS vwap
FROM {ticks} WHERE type = 'ticker'
WINDOW last_20 AS (PARTITION BY pair ORDER BY timestamp NULLS LAST, id ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY pair ORDER BY timestamp NULLS LAST, id ROWS 49 PRECEDING),
       so_far AS (PARTITION BY pair, CAST(timestamp AS DATE) ORDER BY timestamp NULLS LAST, id
                  ROWS UNBOUNDED PRECEDING)
"""

STAGED_ACTIVITY_VIEW = """
CREATE OR REPLACE VIEW public.stg_github_events AS
SELECT id, event_type, actor, repo, created_at, timestamp, ingested_at,
       split_part(repo, '/', 1) AS org_name, split_part(repo, '/', 2) AS repo_name
FROM {events}
"""


def publish_staging(spark: SparkSession, ticks: str, events: str) -> None:
    """Define the staging models as views over two tables; rows stored there later show at once."""
    ensure_namespace(spark, "public")
    spark.sql(STAGED_TICKS_VIEW.format(ticks=ticks))
    spark.sql(STAGED_ACTIVITY_VIEW.format(events=events))


def _stored(data_dir: str, name: str) -> str:
    return f"parquet.`{T.table_path(data_dir, name)}`"


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``crypto_analytics`` and ``developer_activity`` and report their row counts.

    The staging views are defined first, then each mart is written to a new version
    and swapped in.
    """
    publish_staging(spark, _stored(data_dir, "ticks"), _stored(data_dir, "dev_events"))
    counts = [
        ("crypto_analytics",
         publish_table(spark, M.hourly_market_analytics(M.hourly_prices(T.ticks(spark, data_dir))), "marts",
                       "crypto_analytics")),
        ("developer_activity",
         publish_table(spark, A.developer_activity(spark.table("public.stg_github_events")), "marts",
                       "developer_activity")),
    ]
    return spark.createDataFrame(counts, "table_name string, record_count bigint")


#: Returns and ratio of a coin's daily mean prices, oldest first; a day without a price gives no return.
SHARPE_FUNCTIONS = ("""
CREATE OR REPLACE FUNCTION analytics.price_returns(prices ARRAY<DOUBLE>)
RETURNS ARRAY<DOUBLE>
RETURN filter(transform(prices, (price, i) -> (get(prices, i + 1) - price) / nullif(price, 0D)), x -> x IS NOT NULL)
""", """
CREATE OR REPLACE FUNCTION analytics.mean_to_deviation(numbers ARRAY<DOUBLE>)
RETURNS DOUBLE
RETURN aggregate(numbers, named_struct('n', 0D, 'mean', 0D, 'squares', 0D),
                 (a, x) -> named_struct('n', a.n + 1, 'mean', a.mean + (x - a.mean) / (a.n + 1),
                                        'squares', a.squares + (x - a.mean) * (x - a.mean) * a.n / (a.n + 1)),
                 a -> CASE WHEN a.n >= 2 AND a.squares > 0 THEN a.mean / sqrt(a.squares / (a.n - 1)) END)
""", """
CREATE OR REPLACE FUNCTION analytics.sharpe_since(days ARRAY<STRUCT<day: TIMESTAMP_NTZ, price: DOUBLE>>, start TIMESTAMP_NTZ)
RETURNS DOUBLE
RETURN sqrt(365D) * analytics.mean_to_deviation(analytics.price_returns(
           transform(filter(days, x -> x.day > start), x -> x.price)))
""", """
CREATE OR REPLACE FUNCTION analytics.calculate_sharpe_ratio(coin_name STRING, lookback_days INT DEFAULT 30)
RETURNS DOUBLE
RETURN analytics.sharpe_since(
           (SELECT array_sort(collect_list(named_struct('day', day, 'price', avg_price)))
            FROM analytics.crypto_summary WHERE coin = coin_name),
           TIMESTAMP_NTZ '{midnight}' - make_dt_interval(lookback_days))
""")


def publish_sharpe_function(spark: SparkSession, as_of: datetime) -> None:
    """Publish ``calculate_sharpe_ratio(coin_name, lookback_days)`` over the summary table."""
    for statement in SHARPE_FUNCTIONS:
        spark.sql(statement.replace("{midnight}", f"{as_of.date()} 00:00:00"))


def compare_sharpe_ratios(spark: SparkSession, data_dir: str, lookbacks: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Each coin's Sharpe ratio over several lookbacks, through the published function."""
    as_of = S.resolve_as_of(spark)
    publish_table(spark, M.daily_price_summary(T.ticks(spark, data_dir), as_of, 30), "analytics", "crypto_summary")
    publish_sharpe_function(spark, as_of)
    coins = spark.table("analytics.crypto_summary").filter("coin IS NOT NULL").select("coin").distinct()
    return coins.select("coin", F.explode(F.array(*map(F.lit, lookbacks))).alias("lookback_days")).selectExpr(
        "coin", "lookback_days", "analytics.calculate_sharpe_ratio(coin, lookback_days) AS sharpe_ratio")


VOLATILITY_FUNCTION = """
CREATE OR REPLACE FUNCTION analyst.volatility_report(
    start_date DATE DEFAULT DATE '{start}', end_date DATE DEFAULT DATE '{end}',
    min_volatility DOUBLE DEFAULT 0.05)
RETURNS TABLE (coin STRING, avg_volatility DOUBLE, max_volatility DOUBLE, volatile_days BIGINT,
               most_volatile_days ARRAY<DATE>)
RETURN SELECT coin, avg(volatility), max(volatility), count(*),
              transform(array_sort(collect_list(named_struct('k', -volatility, 'd', CAST(day AS DATE)))),
                        x -> x.d)
       FROM analytics.crypto_summary
       WHERE CAST(day AS DATE) BETWEEN start_date AND end_date AND volatility > min_volatility
       GROUP BY coin ORDER BY 2 DESC
"""


def publish_views(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Publish staging models, the summary table, reports and the two macros.

    Returns one row per published object: namespace, name, kind and the job
    whose result it serves.
    """
    as_of = S.resolve_as_of(spark, as_of)
    ticks, events = T.ticks(spark, data_dir), T.dev_events(spark, data_dir)
    daily = M.daily_price_summary(ticks, as_of, 30)
    activity = A.developer_activity(A.stage_activity(events))
    published = []

    def view(ns, name, df, job):
        publish_view(spark, df, ns, name)
        published.append((ns, name, "view", job))

    publish_staging(spark, _stored(data_dir, "ticks"), _stored(data_dir, "dev_events"))
    published += [("public", "stg_crypto_prices", "view", "stage_ticks"),
                  ("public", "stg_github_events", "view", "stage_activity")]
    publish_table(spark, daily, "analytics", "crypto_summary")
    published.append(("analytics", "crypto_summary", "table", "daily_price_summary"))
    summary = spark.table("analytics.crypto_summary")
    view("reporting", "crypto_dashboard", M.market_dashboard(ticks, summary), "market_dashboard")
    view("data_engineering", "pipeline_health", P.feed_health(summary, activity, as_of),
         "feed_health")
    view("analyst", "crypto_trends",
         M.price_trends(M.daily_price_summary(ticks, None, None, with_ma=False), as_of),
         "price_trends")
    view("executive", "kpi_dashboard", P.kpi_dashboard(summary, activity, as_of), "kpi_dashboard")
    publish_sharpe_function(spark, as_of)
    published.append(("analytics", "calculate_sharpe_ratio", "function", "sharpe_ratio"))
    end = as_of.date()
    start = end - timedelta(days=7)
    ensure_namespace(spark, "analyst")
    spark.sql(VOLATILITY_FUNCTION.format(start=start.isoformat(), end=end.isoformat()))
    published.append(("analyst", "volatility_report", "function", "volatility_report"))
    return spark.createDataFrame(published, "namespace string, name string, kind string, contract string")
