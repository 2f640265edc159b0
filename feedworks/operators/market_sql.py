"""Reference SQL (DuckDB dialect) for the market jobs at the default report clock.

Each constant states, over views named like the raw tables, what the job of
the same name returns with ``as_of = 2026-11-01 00:00:00``.  Tests run them
in DuckDB and compare with the Spark jobs.
"""

TICKER_WINDOWS = """
WINDOW w20 AS (PARTITION BY pair ORDER BY timestamp ASC NULLS LAST, id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY pair ORDER BY timestamp ASC NULLS LAST, id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       wv AS (PARTITION BY pair, CAST(timestamp AS DATE) ORDER BY timestamp ASC NULLS LAST, id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Mean of the frame's non-NULL prices: exact decimal sum as a double over the count.
MA20 = "CAST(sum(last) OVER w20 AS DOUBLE) / NULLIF(count(last) OVER w20, 0)"
MA50 = "CAST(sum(last) OVER w50 AS DOUBLE) / NULLIF(count(last) OVER w50, 0)"
SPREAD_PCT = "CASE WHEN bid > 0 THEN CAST(ask - bid AS DOUBLE) / CAST(bid AS DOUBLE) * 100 ELSE 0 END"
VWAP = "CAST(sum(last * volume) OVER wv AS DOUBLE) / NULLIF(CAST(sum(volume) OVER wv AS DOUBLE), 0)"

STAGE_TICKS_SQL = f"""
SELECT id, type, pair, last AS price, bid, ask, high, low, volume, timestamp, source,
       CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       CAST(day(timestamp) AS INTEGER) AS day, ask - bid AS spread,
       {SPREAD_PCT} AS spread_percentage,
       {MA20} AS ma_20, {MA50} AS ma_50, high - low AS daily_range,
       {VWAP} AS vwap
FROM ticks WHERE type = 'ticker'
{TICKER_WINDOWS}
"""

MOVING_AVERAGES_SQL = f"""
SELECT id, pair, timestamp, last AS price, {MA20} AS ma_20, {MA50} AS ma_50
FROM ticks WHERE type = 'ticker'
{TICKER_WINDOWS}
"""

RUNNING_VWAP_SQL = f"""
SELECT id, pair, timestamp, last AS price, volume, {VWAP} AS vwap
FROM ticks WHERE type = 'ticker'
{TICKER_WINDOWS}
"""

SIGNAL = """CASE WHEN n20 > 0 AND price * n20 > s20 AND n50 > 0 AND s20 * n50 > s50 * n20 THEN 'STRONG_BUY'
     WHEN n20 > 0 AND price * n20 > s20 THEN 'BUY'
     WHEN n20 > 0 AND price * n20 < s20 AND n50 > 0 AND s20 * n50 < s50 * n20 THEN 'STRONG_SELL'
     WHEN n20 > 0 AND price * n20 < s20 THEN 'SELL'
     ELSE 'HOLD' END"""

TICK_SUMS = f"""
SELECT id, pair, timestamp, last AS price,
       sum(last) OVER w20 AS s20, count(last) OVER w20 AS n20,
       sum(last) OVER w50 AS s50, count(last) OVER w50 AS n50
FROM ticks WHERE type = 'ticker'
{TICKER_WINDOWS}
"""

TICK_SIGNALS_SQL = f"""
SELECT id, pair, timestamp, price, CAST(s20 AS DOUBLE) / n20 AS ma_20, CAST(s50 AS DOUBLE) / n50 AS ma_50,
       {SIGNAL} AS signal
FROM ({TICK_SUMS}) t
"""

HOURLY_PRICES_SQL = f"""
SELECT pair, date_trunc('hour', timestamp) AS hour, avg(last) AS avg_price, min(last) AS min_price,
       max(last) AS max_price, avg(bid) AS avg_bid, avg(ask) AS avg_ask, avg(ask - bid) AS avg_spread,
       avg({SPREAD_PCT}) AS avg_spread_percentage, CAST(sum(volume) AS DECIMAL(30,8)) AS total_volume,
       count(*) AS data_points
FROM ticks WHERE type = 'ticker'
GROUP BY pair, date_trunc('hour', timestamp)
"""

DAILY_ROLLUP_SQL = f"""
SELECT pair, date_trunc('day', hour) AS day, avg(avg_price) AS daily_avg_price,
       min(avg_price) AS daily_min_price, max(avg_price) AS daily_max_price,
       avg(avg_spread_percentage) AS daily_avg_spread_pct,
       CAST(sum(total_volume) AS DECIMAL(30,8)) AS daily_total_volume, count(*) AS hourly_intervals
FROM ({HOURLY_PRICES_SQL}) h
GROUP BY pair, date_trunc('day', hour)
"""

HOURLY_MARKET_ANALYTICS_SQL = f"""
WITH h AS ({HOURLY_PRICES_SQL}),
d AS ({DAILY_ROLLUP_SQL.replace(HOURLY_PRICES_SQL, "SELECT * FROM h")}),
c AS (
  SELECT *, lag(avg_price) OVER w AS prev_hour_price, lag(total_volume) OVER w AS prev_hour_volume,
         lag(avg_spread_percentage) OVER w AS prev_hour_spread_pct
  FROM h WINDOW w AS (PARTITION BY pair ORDER BY hour ASC NULLS LAST)),
e AS (
  SELECT *,
    CASE WHEN prev_hour_price <> 0 THEN (avg_price - prev_hour_price) / prev_hour_price * 100 END AS pct_change,
    CASE WHEN prev_hour_volume <> 0 THEN (CAST(total_volume AS DOUBLE) - CAST(prev_hour_volume AS DOUBLE))
         / CAST(prev_hour_volume AS DOUBLE) * 100 END AS volume_pct_change,
    avg_spread_percentage - prev_hour_spread_pct AS spread_pct_change
  FROM c)
SELECT e.pair, e.hour, avg_price, avg_bid, avg_ask, avg_spread, avg_spread_percentage, total_volume,
       data_points, prev_hour_price, pct_change, prev_hour_volume, volume_pct_change,
       prev_hour_spread_pct, spread_pct_change, d.daily_avg_price, d.daily_min_price, d.daily_max_price,
       d.daily_avg_spread_pct, d.daily_total_volume, d.hourly_intervals,
       CASE WHEN abs(pct_change) > 5 THEN 'High' WHEN abs(pct_change) > 2 THEN 'Medium' ELSE 'Low' END
         AS volatility_level,
       CASE WHEN volume_pct_change > 50 THEN 'High' WHEN volume_pct_change > 20 THEN 'Medium' ELSE 'Low' END
         AS volume_trend
FROM e LEFT JOIN d ON e.pair = d.pair AND date_trunc('day', e.hour) = d.day
"""

LATEST_TICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       id, pair, last, bid, ask, volume, timestamp
FROM ticks ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 5
"""

LATEST = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
  FROM ({TICK_SUMS}) t) x WHERE rn = 1
"""

LATEST_PRICES_SQL = f"""
SELECT pair AS coin, price AS current_price, CAST(s20 AS DOUBLE) / n20 AS ma_20,
       CAST(s50 AS DOUBLE) / n50 AS ma_50, id, timestamp
FROM ({LATEST}) l
"""

PRICE_SUMMARY_SQL = """
SELECT pair AS coin, count(*) AS data_points, avg(last) AS avg_price, min(last) AS min_price,
       max(last) AS max_price, stddev_samp(last) AS price_volatility
FROM ticks WHERE timestamp > TIMESTAMP '2026-10-31 00:00:00'
GROUP BY pair
"""

DAILY_PRICE_SUMMARY_SQL = f"""
SELECT pair AS coin, date_trunc('day', timestamp) AS day, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, stddev_samp(price) AS volatility,
       count(*) AS data_points,
       count(*) FILTER (WHERE n20 > 0 AND price * n20 > s20) / count(*) AS pct_above_ma20
FROM ({TICK_SUMS}) t
WHERE timestamp > TIMESTAMP '2026-10-02 00:00:00'
GROUP BY pair, date_trunc('day', timestamp)
"""

COIN_BASELINE_SQL = f"""
SELECT coin, avg(volatility) AS avg_daily_volatility, avg(avg_price) AS avg_price_30d
FROM ({DAILY_PRICE_SUMMARY_SQL}) d GROUP BY coin
"""

MARKET_DASHBOARD_SQL = f"""
SELECT l.pair AS coin, l.price AS current_price, CAST(s20 AS DOUBLE) / n20 AS ma_20,
       CAST(s50 AS DOUBLE) / n50 AS ma_50, b.avg_daily_volatility, b.avg_price_30d,
       CASE WHEN b.avg_price_30d <> 0 THEN (CAST(l.price AS DOUBLE) - b.avg_price_30d) / b.avg_price_30d * 100 END
         AS pct_change_30d,
       {SIGNAL} AS signal
FROM ({LATEST}) l JOIN ({COIN_BASELINE_SQL}) b ON l.pair = b.coin
"""

PRICE_TRENDS_SQL = """
WITH d AS (
  SELECT pair AS coin, date_trunc('day', timestamp) AS day, avg(last) AS avg_price
  FROM ticks WHERE type = 'ticker' GROUP BY pair, date_trunc('day', timestamp)),
l AS (
  SELECT *, lag(avg_price, 7) OVER w AS p7, lag(avg_price, 30) OVER w AS p30
  FROM d WINDOW w AS (PARTITION BY coin ORDER BY day ASC NULLS LAST))
SELECT coin, day, avg_price,
       CASE WHEN p7 <> 0 THEN (avg_price - p7) / p7 * 100 END AS weekly_change,
       CASE WHEN p30 <> 0 THEN (avg_price - p30) / p30 * 100 END AS monthly_change
FROM l WHERE day >= TIMESTAMP '2026-08-03 00:00:00'
"""

DAILY_RETURNS_SQL = f"""
SELECT coin, day, avg_price,
       CASE WHEN avg_price <> 0 THEN (lead(avg_price) OVER (PARTITION BY coin ORDER BY day) - avg_price)
            / avg_price END AS daily_return
FROM ({DAILY_PRICE_SUMMARY_SQL}) d
WHERE day > TIMESTAMP '2026-10-02 00:00:00'
"""

SHARPE_RATIO_SQL = f"""
SELECT coin, CASE WHEN count(daily_return) >= 2 AND stddev_samp(daily_return) <> 0
                  THEN avg(daily_return) / stddev_samp(daily_return) * sqrt(365) END AS sharpe_ratio
FROM ({DAILY_RETURNS_SQL}) r GROUP BY coin
"""

VOLATILITY_REPORT_SQL = f"""
SELECT coin, avg(volatility) AS avg_volatility, max(volatility) AS max_volatility,
       count(*) AS volatile_days,
       list(CAST(day AS DATE) ORDER BY volatility DESC, day ASC) AS most_volatile_days
FROM ({DAILY_PRICE_SUMMARY_SQL}) d
WHERE CAST(day AS DATE) BETWEEN DATE '2026-10-25' AND DATE '2026-11-01' AND volatility > 0.05
GROUP BY coin ORDER BY avg_volatility DESC
"""

COMPARE_SHARPE_RATIOS_SQL = f"""
WITH daily AS MATERIALIZED (SELECT coin, day, avg_price FROM ({DAILY_PRICE_SUMMARY_SQL}) d WHERE coin IS NOT NULL),
returns AS (
  SELECT coin, lookback_days, (lead(avg_price) OVER (PARTITION BY coin, lookback_days ORDER BY day) - avg_price)
                              / nullif(avg_price, 0) AS daily_return
  FROM daily, (VALUES (7), (14), (30)) AS t(lookback_days)
  WHERE day > TIMESTAMP '2026-11-01 00:00:00' - to_days(lookback_days))
SELECT c.coin, c.lookback_days,
       CASE WHEN count(daily_return) >= 2 AND stddev_samp(daily_return) <> 0
            THEN avg(daily_return) / stddev_samp(daily_return) * sqrt(365) END AS sharpe_ratio
FROM (SELECT DISTINCT coin, lookback_days FROM daily, (VALUES (7), (14), (30)) AS t(lookback_days)) c
LEFT JOIN returns r ON r.coin = c.coin AND r.lookback_days = c.lookback_days
GROUP BY c.coin, c.lookback_days
"""

BACKTEST_SIGNALS_SQL = f"""
WITH s AS (SELECT * FROM ({TICK_SIGNALS_SQL}) t WHERE pair IS NOT NULL),
e AS (SELECT pair, timestamp, arg_min(price, id) AS exit FROM s WHERE price IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
m AS (SELECT s.pair, signal, CASE WHEN price <> 0 THEN price END AS price, CASE WHEN price <> 0 THEN exit END AS exit
      FROM s ASOF LEFT JOIN e ON s.pair = e.pair AND s.timestamp + INTERVAL 24 HOUR <= e.timestamp)
SELECT pair AS coin, signal, count(*) AS signals, count(exit) AS measured,
       avg(CAST(exit - price AS DOUBLE) / CAST(price AS DOUBLE) * 100) AS avg_change_pct,
       count(*) FILTER (WHERE exit > price) / NULLIF(count(exit), 0) AS rise_share
FROM m GROUP BY pair, signal
"""

RETURN_CORRELATIONS_SQL = """
WITH d AS (SELECT pair AS coin, CAST(timestamp AS DATE) AS day, CAST(sum(last) AS DOUBLE) / count(last) AS price
           FROM ticks WHERE type = 'ticker' AND pair IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
r AS (SELECT d.coin, d.day, (d.price - p.price) / p.price AS change
      FROM d JOIN d p ON p.coin = d.coin AND p.day = d.day - 1 WHERE p.price <> 0 AND d.price IS NOT NULL),
c AS (SELECT DISTINCT coin FROM d)
SELECT a.coin AS coin_a, b.coin AS coin_b, count(y.change) AS days,
       CASE WHEN max(x.change) FILTER (WHERE y.change IS NOT NULL) - min(x.change) FILTER (WHERE y.change IS NOT NULL) > 1e-13
                 AND max(y.change) - min(y.change) > 1e-13 THEN corr(x.change, y.change) END AS correlation
FROM c a JOIN c b ON a.coin < b.coin LEFT JOIN r x ON x.coin = a.coin LEFT JOIN r y ON y.coin = b.coin AND y.day = x.day
GROUP BY a.coin, b.coin
"""
