"""Reference SQL for the serving jobs' returned rows."""

from feedworks.operators.activity_sql import DEVELOPER_DAYS
from feedworks.operators.ingest_sql import INGEST_ACTIVITY_STREAM_SQL, INGEST_TICK_STREAM_SQL
from feedworks.operators.market_sql import HOURLY_MARKET_ANALYTICS_SQL

REFRESH_MARTS_SQL = f"""
SELECT 'crypto_analytics' AS table_name, count(*) AS record_count FROM ({HOURLY_MARKET_ANALYTICS_SQL}) a
UNION ALL
SELECT 'developer_activity', count(*) FROM ({DEVELOPER_DAYS}) d
"""

PUBLISH_VIEWS_SQL = """
SELECT * FROM (VALUES
  ('public', 'stg_crypto_prices', 'view', 'stage_ticks'),
  ('public', 'stg_github_events', 'view', 'stage_activity'),
  ('analytics', 'crypto_summary', 'table', 'daily_price_summary'),
  ('reporting', 'crypto_dashboard', 'view', 'market_dashboard'),
  ('data_engineering', 'pipeline_health', 'view', 'feed_health'),
  ('analyst', 'crypto_trends', 'view', 'price_trends'),
  ('executive', 'kpi_dashboard', 'view', 'kpi_dashboard'),
  ('analytics', 'calculate_sharpe_ratio', 'function', 'sharpe_ratio'),
  ('analyst', 'volatility_report', 'function', 'volatility_report'))
  AS t(namespace, name, kind, contract)
"""

# The marts over stored and accepted rows; the inner names stand for the grown tables.
INGEST_TO_MARTS_SQL = f"""
WITH new_ticks AS MATERIALIZED ({INGEST_TICK_STREAM_SQL}),
new_events AS MATERIALIZED ({INGEST_ACTIVITY_STREAM_SQL}),
all_ticks AS MATERIALIZED (
  SELECT id, type, pair, last, bid, ask, high, low, volume, timestamp, source FROM ticks
  UNION ALL SELECT "offset", type, pair, last, bid, ask, high, low, volume, timestamp, source FROM new_ticks),
all_events AS MATERIALIZED (
  SELECT id, event_type, actor, repo, created_at FROM dev_events
  UNION ALL SELECT id, event_type, actor, repo, created_at FROM new_events),
market AS (WITH ticks AS (SELECT * FROM all_ticks) SELECT * FROM ({HOURLY_MARKET_ANALYTICS_SQL})),
activity AS (
  SELECT CAST(created_at AS DATE) AS activity_date, actor, count(DISTINCT id) AS total_events FROM all_events GROUP BY ALL)
SELECT 'crypto_analytics' AS mart, pair AS subject, hour AS period, data_points AS records, avg_price FROM market
UNION ALL
SELECT 'developer_activity', actor, CAST(activity_date AS TIMESTAMP), total_events, NULL FROM activity
"""
