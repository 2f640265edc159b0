"""Reference SQL (DuckDB dialect) for reports and quality checks, ``as_of = 2026-11-01``."""

from feedworks.operators.activity_sql import (DEVELOPER_DAYS, TOP_DEVELOPERS_SQL,
                                              WEATHER_SUMMARY_SQL)
from feedworks.operators.market_sql import DAILY_PRICE_SUMMARY_SQL, PRICE_SUMMARY_SQL

AS_OF = "TIMESTAMP '2026-11-01 00:00:00'"


def _one_decimal(x: str) -> str:
    return f"CAST(CAST(round(CAST({x} AS DECIMAL(38,10)), 1) AS DECIMAL(38,1)) AS VARCHAR)"


REPORT_HEADLINES_SQL = f"""
WITH p AS ({PRICE_SUMMARY_SQL}), t AS ({TOP_DEVELOPERS_SQL}), w AS ({WEATHER_SUMMARY_SQL})
SELECT (SELECT count(*) FROM p) AS num_coins,
       (SELECT count(*) FROM t) AS top_developers,
       CASE WHEN (SELECT count(*) FROM t) > 0 THEN (SELECT actor FROM t WHERE rank = 1) ELSE 'N/A' END
         AS most_active,
       (SELECT count(*) FROM w) AS num_cities,
       (SELECT CAST(coalesce(sum(data_points), 0) AS BIGINT) FROM w) AS total_data_points,
       (SELECT {_one_decimal('min(min_temperature)')} || '°C to ' || {_one_decimal('max(max_temperature)')}
               || '°C' FROM w) AS temperature_range,
       (SELECT {_one_decimal('avg(avg_temperature)')} || '°C' FROM w) AS avg_temperature
"""

FEED_HEALTH_SQL = f"""
WITH d AS ({DAILY_PRICE_SUMMARY_SQL}), a AS ({DEVELOPER_DAYS}),
u AS (
  SELECT 'crypto_prices' AS pipeline, count(*) AS total_records, max(day) AS latest_record,
         count(DISTINCT day) AS days_with_data FROM d
  UNION ALL
  SELECT 'github_events', count(*), CAST(max(activity_date) AS TIMESTAMP), count(DISTINCT activity_date) FROM a)
SELECT pipeline, total_records, latest_record,
       CAST(floor((epoch_us({AS_OF}) - epoch_us(latest_record)) / 1000000) AS BIGINT) AS lag, days_with_data
FROM u
"""

KPI_COUNTS = f"""
WITH d AS ({DAILY_PRICE_SUMMARY_SQL}), a AS ({DEVELOPER_DAYS})
SELECT (SELECT sum(data_points) FROM d) AS volume,
       (SELECT count(DISTINCT coin) FROM d) AS coins,
       (SELECT count(DISTINCT actor) FROM a WHERE activity_date > DATE '2026-10-02') AS devs
"""

KPI_DASHBOARD_SQL = f"""
WITH k AS ({KPI_COUNTS})
SELECT 'Data Volume' AS metric, 'Total Records Processed' AS description, format('{{:,}}', volume) AS value FROM k
UNION ALL SELECT 'Active Cryptocurrencies', 'Unique coins tracked', CAST(coins AS VARCHAR) FROM k
UNION ALL SELECT 'Developer Activity', 'Active developers (30d)', CAST(devs AS VARCHAR) FROM k
"""

APPROX_KPI_DASHBOARD_SQL = f"""
WITH k AS ({KPI_COUNTS})
SELECT 'Data Volume' AS metric, CAST(volume AS DOUBLE) AS value FROM k
UNION ALL SELECT 'Active Cryptocurrencies', CAST(coins AS DOUBLE) FROM k
UNION ALL SELECT 'Developer Activity', CAST(devs AS DOUBLE) FROM k
"""

SOURCE_FRESHNESS_SQL = """
SELECT 'crypto' AS source, count(*) AS records_last_hour, max(timestamp) AS latest_record
FROM ticks WHERE timestamp > TIMESTAMP '2026-10-31 23:00:00'
UNION ALL SELECT 'github', count(*), max(timestamp) FROM dev_events
WHERE timestamp > TIMESTAMP '2026-10-31 23:00:00'
UNION ALL SELECT 'weather', count(*), max(timestamp) FROM weather_obs
WHERE timestamp > TIMESTAMP '2026-10-31 23:00:00'
"""

TABLE_SUMMARY_SQL = f"""
SELECT * FROM (
  SELECT 'raw_crypto_prices' AS table_name, count(*) AS record_count, max(timestamp) AS last_updated,
         {AS_OF} AS migration_date FROM ticks
  UNION ALL SELECT 'raw_github_events', count(*), max(timestamp), {AS_OF} FROM dev_events
  UNION ALL SELECT 'raw_weather_data', count(*), max(timestamp), {AS_OF} FROM weather_obs) s
WHERE record_count > 0 ORDER BY table_name
"""

NULL_ROWS_SQL = "SELECT count(*) FILTER (WHERE last IS NULL OR pair IS NULL) AS crypto_nulls FROM ticks"

STALENESS_HOURS_SQL = f"""
SELECT (epoch_us({AS_OF}) - epoch_us(max(timestamp))) / 3.6e9 AS weather_freshness FROM weather_obs
"""

QUALITY_REPORT_SQL = f"""
WITH v AS (
  SELECT 'raw_crypto_prices' AS table_name, 'crypto_nulls' AS metric_name,
         CAST((SELECT count(*) FILTER (WHERE last IS NULL OR pair IS NULL) FROM ticks) AS DOUBLE) AS metric_value,
         0.0 AS threshold
  UNION ALL SELECT 'raw_github_events', 'github_duplicates',
         CAST((SELECT count(*) - count(DISTINCT id) FROM dev_events) AS DOUBLE), 0.0
  UNION ALL SELECT 'raw_weather_data', 'weather_freshness',
         (SELECT (epoch_us({AS_OF}) - epoch_us(max(timestamp))) / 3.6e9 FROM weather_obs), 6.0)
SELECT table_name, metric_name, metric_value, CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN metric_value IS NULL OR metric_value > threshold THEN 'warn' ELSE 'ok' END AS status,
       {AS_OF} AS created_at
FROM v
"""

VALIDATE_EXPECTATIONS_SQL = f"""
WITH s AS ({PRICE_SUMMARY_SQL}),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE coin IS NULL) AS u0,
             count(*) FILTER (WHERE avg_price IS NULL) AS u1, count(*) FILTER (WHERE avg_price < 0) AS u2,
             count(*) FILTER (WHERE coin IS NOT NULL
                              AND coin NOT IN ('zel_jpy', 'qor_jpy', 'vant_jpy', 'mibo_jpy')) AS u3
      FROM s)
SELECT 'not_null' AS expectation, 'coin' AS "column", n AS element_count, u0 AS unexpected_count, u0 = 0 AS success FROM a
UNION ALL SELECT 'not_null', 'avg_price', n, u1, u1 = 0 FROM a
UNION ALL SELECT 'between', 'avg_price', n, u2, u2 = 0 FROM a
UNION ALL SELECT 'in_set', 'coin', n, u3, u3 = 0 FROM a
"""

NOT_NULL_FAILURES_SQL = """
SELECT 'pair' AS column_name, id FROM ticks WHERE type = 'ticker' AND pair IS NULL
UNION ALL SELECT 'price', id FROM ticks WHERE type = 'ticker' AND last IS NULL
"""


def _daily_quality_sql(table: str, name: str, inserted: str, identity: str, columns: str) -> str:
    missing = " OR ".join(f"{column} IS NULL" for column in columns.split(", "))
    return f"""
SELECT '{name}' AS table_name, CAST({inserted} AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE {missing}) AS incomplete,
       count(*) FILTER (WHERE timestamp IS NOT NULL AND earlier > 0) AS resent,
       count(*) FILTER (WHERE {inserted} > timestamp + INTERVAL 6 HOUR) AS late,
       count(*) FILTER (WHERE timestamp > {inserted}) AS ahead
FROM (SELECT *, row_number() OVER (PARTITION BY {identity} ORDER BY {inserted}, id) - 1 AS earlier FROM {table}) rows
GROUP BY day"""


TICK_CONTENT = "type, pair, last, bid, ask, high, low, volume, timestamp, source"
EVENT_CONTENT = "id, event_type, actor, repo, created_at, timestamp"
WEATHER_CONTENT = "city, temperature, humidity, pressure, weather, description, wind_speed, timestamp"
QUALITY_HISTORY_SQL = " UNION ALL ".join([
    _daily_quality_sql("ticks", "raw_crypto_prices", "created_at", TICK_CONTENT, f"id, created_at, {TICK_CONTENT}"),
    _daily_quality_sql("dev_events", "raw_github_events", "ingested_at", EVENT_CONTENT, f"ingested_at, {EVENT_CONTENT}"),
    _daily_quality_sql("weather_obs", "raw_weather_data", "created_at", WEATHER_CONTENT, f"id, created_at, {WEATHER_CONTENT}")])
