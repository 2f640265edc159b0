"""Reference SQL (DuckDB dialect, its JSON functions) for message validation and routing.

One CTE per topic computes the first failed check; accepted messages have a
NULL reason.  Numbers are read from their JSON text, so they convert with
DuckDB's decimal rounding, half away from zero.
"""

ZONE = "'(Z|[+-][0-9][0-9](:?[0-9][0-9])?)$'"
NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR')"
# One row per message: copies of a (topic, partition, offset) are the same message.
MESSAGES = """(SELECT * FROM feed_messages
               QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY timestamp) = 1)"""


def _present(key):
    return f"json_extract(j, '$.{key}') IS NOT NULL"


def _text(key):
    return f"json_extract_string(j, '$.{key}')"


def _number(key, dtype):
    t = f"json_type(j, '$.{key}')"
    return f"CASE WHEN {t} IN {NUMERIC} THEN TRY_CAST(trim({_text(key)}) AS {dtype}) END"


def _number_bad(key, dtype):
    t = f"json_type(j, '$.{key}')"
    return f"({t} IS NOT NULL AND {t} <> 'NULL' AND ({_number(key, dtype)}) IS NULL)"


def _ts(key):
    return f"TRY_CAST(regexp_replace({_text(key)}, {ZONE}, '') AS TIMESTAMP)"


def _ts_bad(key):
    return f"({_text(key)} IS NOT NULL AND {_ts(key)} IS NULL)"


def _int_bad(key):
    v = _number(key, "DECIMAL(38,8)")
    return f"({_number_bad(key, 'DECIMAL(38,8)')} OR (({v}) IS NOT NULL AND TRY_CAST(round({v}, 0) AS INTEGER) IS NULL))"


_PRICES = ("last", "bid", "ask", "high", "low", "volume")

TICKS = f"""
SELECT topic, "partition", "offset", value, ok, obj,
  coalesce({_text('type')} = 'ticker', false) AS is_ticker,
  NOT coalesce({_text('type')} = 'ticker', false) AND {_present('coin')} AND {_present('price')} AS is_legacy,
  {" OR ".join(_number_bad(k, "DECIMAL(20,8)") for k in _PRICES)} OR {_ts_bad('timestamp')} AS ticker_bad,
  {_number_bad('price', 'DECIMAL(20,8)')} OR {_ts_bad('timestamp')} AS legacy_bad,
  length({_text('type')}) > 50 OR length({_text('pair')}) > 50 OR length({_text('source')}) > 50 AS ticker_long,
  length({_text('coin')}) > 50 OR length({_text('source')}) > 50 AS legacy_long,
  {_text('type')} AS t_type, {_text('pair')} AS t_pair, {_text('coin')} AS t_coin,
  {", ".join(f"{_number(k, 'DECIMAL(20,8)')} AS t_{k}" for k in (*_PRICES, "price"))},
  {_ts('timestamp')} AS t_timestamp, {_text('source')} AS t_source, {_present('source')} AS has_source
FROM (SELECT *, json_valid(value) AS ok, coalesce(json_type(j) = 'OBJECT', false) AS obj
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM {MESSAGES} fm
            WHERE topic = 'crypto_prices') f) m
"""

TICK_REASONS = f"""
SELECT *,
  CASE WHEN NOT coalesce(ok, false) THEN 'malformed' WHEN NOT obj THEN 'not_object'
       WHEN NOT is_ticker AND NOT is_legacy THEN 'unroutable'
       WHEN (is_ticker AND ticker_bad) OR (is_legacy AND legacy_bad) THEN 'bad_value'
       WHEN (is_ticker AND coalesce(ticker_long, false)) OR (is_legacy AND coalesce(legacy_long, false))
         THEN 'too_long' END AS reason
FROM ({TICKS}) t
"""

_ACTIVITY_KEYS = ("id", "type", "actor", "repo", "created_at", "timestamp")

ACTIVITY_REASONS = f"""
SELECT topic, "partition", "offset", value,
  CASE WHEN NOT coalesce(ok, false) THEN 'malformed' WHEN NOT obj THEN 'not_object'
       WHEN NOT ({" AND ".join(_present(k) for k in _ACTIVITY_KEYS)}) THEN 'missing_key'
       WHEN {_text('id')} IS NULL THEN 'null_id'
       WHEN {_ts_bad('created_at')} OR {_ts_bad('timestamp')} THEN 'bad_value'
       WHEN length({_text('id')}) > 100 OR length({_text('type')}) > 50 OR length({_text('actor')}) > 100
            OR length({_text('repo')}) > 200 THEN 'too_long' END AS reason
FROM (SELECT *, json_valid(value) AS ok, coalesce(json_type(j) = 'OBJECT', false) AS obj
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM {MESSAGES} fm
            WHERE topic = 'github_events') f) m
"""

_WEATHER_KEYS = ("city", "temperature", "humidity", "pressure", "weather", "description",
                 "wind_speed", "timestamp")

WEATHER_REASONS = f"""
SELECT topic, "partition", "offset", value,
  CASE WHEN NOT coalesce(ok, false) THEN 'malformed' WHEN NOT obj THEN 'not_object'
       WHEN NOT ({" AND ".join(_present(k) for k in _WEATHER_KEYS)}) THEN 'missing_key'
       WHEN {_number_bad('temperature', 'DECIMAL(5,2)')} OR {_number_bad('wind_speed', 'DECIMAL(5,2)')}
            OR {_int_bad('humidity')} OR {_int_bad('pressure')} OR {_ts_bad('timestamp')} THEN 'bad_value'
       WHEN length({_text('city')}) > 100 OR length({_text('weather')}) > 50
            OR length({_text('description')}) > 200 THEN 'too_long' END AS reason
FROM (SELECT *, json_valid(value) AS ok, coalesce(json_type(j) = 'OBJECT', false) AS obj
      FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM {MESSAGES} fm
            WHERE topic = 'weather_data') f) m
"""

REJECT_FEED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", value, reason FROM ({TICK_REASONS}) a WHERE reason IS NOT NULL
UNION ALL SELECT * FROM ({ACTIVITY_REASONS}) b WHERE reason IS NOT NULL
UNION ALL SELECT * FROM ({WEATHER_REASONS}) c WHERE reason IS NOT NULL
"""


INGEST_TICK_STREAM_SQL = f"""
SELECT "partition", "offset",
  CASE WHEN is_ticker THEN t_type ELSE 'legacy' END AS type,
  CASE WHEN is_ticker THEN t_pair ELSE t_coin END AS pair,
  {", ".join(f"CASE WHEN is_ticker THEN t_{k} ELSE t_price END AS {k}" for k in _PRICES[:5])},
  CASE WHEN is_ticker THEN t_volume ELSE CAST(0 AS DECIMAL(20,8)) END AS volume,
  t_timestamp AS timestamp,
  CASE WHEN is_ticker OR has_source THEN t_source ELSE 'legacy' END AS source
FROM ({TICK_REASONS}) r WHERE reason IS NULL
"""

INGEST_WEATHER_STREAM_SQL = f"""
SELECT "partition", "offset", {_text('city')} AS city,
  {_number('temperature', 'DECIMAL(5,2)')} AS temperature,
  CAST(round({_number('humidity', 'DECIMAL(38,8)')}, 0) AS INTEGER) AS humidity,
  CAST(round({_number('pressure', 'DECIMAL(38,8)')}, 0) AS INTEGER) AS pressure,
  {_text('weather')} AS weather, {_text('description')} AS description,
  {_number('wind_speed', 'DECIMAL(5,2)')} AS wind_speed, {_ts('timestamp')} AS timestamp
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM ({WEATHER_REASONS}) w
      WHERE reason IS NULL) a
"""

INGEST_ACTIVITY_STREAM_SQL = f"""
WITH v AS (
  SELECT "partition", "offset", {_text('id')} AS id, {_text('type')} AS event_type,
         {_text('actor')} AS actor, {_text('repo')} AS repo, {_ts('created_at')} AS created_at,
         {_ts('timestamp')} AS timestamp
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM ({ACTIVITY_REASONS}) a
        WHERE reason IS NULL) b
  WHERE {_text('id')} NOT IN (SELECT id FROM dev_events WHERE id IS NOT NULL))
SELECT id, event_type, actor, repo, created_at, timestamp, "partition", "offset"
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") AS rn FROM v) x
WHERE rn = 1
"""
