"""Reference SQL (DuckDB dialect) for lake copies, cursor extracts and the layout migration."""

PRICES_AS_DOUBLE = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in
                             ("last", "bid", "ask", "high", "low", "volume"))

LAKE_STAGING_TICKS_SQL = f"""
SELECT id, type, pair, {PRICES_AS_DOUBLE}, timestamp, 'postgres_stream' AS source FROM ticks
"""

LAKE_STAGING_ACTIVITY_SQL = """
SELECT id, event_type, actor, repo, created_at, timestamp, 'postgres_stream' AS source FROM dev_events
"""

LAKE_STAGING_WEATHER_SQL = """
SELECT id, city, CAST(temperature AS DOUBLE) AS temperature, humidity, description, timestamp,
       'postgres_stream' AS source
FROM weather_obs
"""

SNAPSHOT_TICKS_TO_LAKE_SQL = """
SELECT id, type, pair, last, bid, ask, high, low, volume, timestamp, source FROM ticks
"""

SNAPSHOT_ACTIVITY_TO_LAKE_SQL = """
SELECT id, event_type, actor, repo, created_at, timestamp FROM dev_events
"""

SNAPSHOT_WEATHER_TO_LAKE_SQL = """
SELECT id, city, temperature, humidity, description, timestamp FROM weather_obs
"""

INCREMENTAL_EXTRACT_TICKS_SQL = f"""
WITH m AS (SELECT max(timestamp) AS m FROM ticks WHERE timestamp > TIMESTAMP '2026-10-31 12:00:00')
SELECT id, type, pair, {PRICES_AS_DOUBLE}, timestamp, 'postgres_stream' AS source, m.m AS new_cursor
FROM ticks, m WHERE timestamp > TIMESTAMP '2026-10-31 12:00:00' AND timestamp <= m.m
"""

MIGRATE_TICK_LAYOUT_SQL = """
SELECT id, 'legacy' AS type, coin AS pair, price AS last, price AS bid, price AS ask, price AS high,
       price AS low, CAST(0 AS DECIMAL(20,8)) AS volume, timestamp, coalesce(source, 'legacy') AS source,
       created_at
FROM old_ticks
UNION ALL
SELECT id, type, pair, last, bid, ask, high, low, volume, timestamp, source, created_at FROM ticks
"""

REPLICATE_BY_CURSOR_SQL = """
WITH t AS (
  SELECT id, timestamp, created_at,
         greatest(0, CAST(ceil((epoch_us(created_at) - epoch_us(TIMESTAMP '2026-08-03 00:00:00')) / 10000000.0)
                          AS BIGINT)) AS k
  FROM ticks WHERE timestamp IS NOT NULL),
p AS (SELECT k, max(timestamp) AS m FROM t GROUP BY k),
c AS (SELECT k, max(m) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p)
SELECT t.id, t.timestamp, t.created_at,
       CASE WHEN TIMESTAMP '2026-08-03 00:00:00' + to_seconds(t.k * 10) <= TIMESTAMP '2026-11-01 00:00:00'
             AND t.timestamp > greatest(coalesce(c.before, TIMESTAMP '2026-08-02 23:55:00'),
                                        TIMESTAMP '2026-08-02 23:55:00')
            THEN TIMESTAMP '2026-08-03 00:00:00' + to_seconds(t.k * 10) END AS copied_at
FROM t JOIN c ON t.k = c.k
"""

REPAIR_TICK_HISTORY_SQL = f"""
WITH u AS (SELECT * REPLACE (CASE WHEN source = 'kestrel-ex' THEN timestamp - INTERVAL 9 HOUR ELSE timestamp END AS timestamp)
           FROM ({MIGRATE_TICK_LAYOUT_SQL}) m),
n AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY type, pair, last, bid, ask, high, low, volume, timestamp, source) AS copies
      FROM u WINDOW w AS (PARTITION BY type, pair, last, bid, ask, high, low, volume, timestamp, source ORDER BY created_at, id))
SELECT id, type, pair, last, bid, ask, high, low, volume, timestamp, source, created_at,
       CASE WHEN timestamp IS NULL THEN 1 ELSE copies END AS copies
FROM n WHERE timestamp IS NULL OR place = 1
"""
