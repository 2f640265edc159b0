"""Reference SQL (DuckDB dialect, its JSON functions) for the landed-response parsers."""

FLATTEN_ACTIVITY_RESPONSES_SQL = r"""
WITH r AS (SELECT response_id, body, fetched_at FROM api_responses
           WHERE feed = 'activity' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT response_id, fetched_at, i AS position, json_extract(body, '$[' || i || ']') AS e
      FROM r, range(0, CAST(json_array_length(body) AS BIGINT)) t(i))
SELECT response_id, CAST(position AS INTEGER) AS position, json_extract_string(e, '$.id') AS id,
       json_extract_string(e, '$.type') AS type, json_extract_string(e, '$.actor.login') AS actor,
       json_extract_string(e, '$.repo.name') AS repo,
       TRY_CAST(regexp_replace(json_extract_string(e, '$.created_at'),
                               '(Z|[+-][0-9][0-9](:?[0-9][0-9])?)$', '') AS TIMESTAMP) AS created_at,
       fetched_at AS timestamp
FROM e
WHERE json_extract(e, '$.id') IS NOT NULL AND json_extract(e, '$.type') IS NOT NULL
  AND json_extract(e, '$.actor.login') IS NOT NULL AND json_extract(e, '$.repo.name') IS NOT NULL
  AND json_extract(e, '$.created_at') IS NOT NULL
"""

UNIQUE_FAILURES_SQL = f"""
SELECT id, count(*) AS n FROM ({FLATTEN_ACTIVITY_RESPONSES_SQL}) f
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

DUPLICATE_COUNT_SQL = f"""
SELECT 'raw_github_events' AS source, count(*) - count(DISTINCT id) AS github_duplicates FROM dev_events
UNION ALL
SELECT 'landed_responses', count(*) - count(DISTINCT id) FROM ({FLATTEN_ACTIVITY_RESPONSES_SQL}) f
"""

INSERT_NEW_ACTIVITY_SQL = f"""
WITH n AS (SELECT * FROM ({FLATTEN_ACTIVITY_RESPONSES_SQL}) f
           WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM dev_events WHERE id IS NOT NULL))
SELECT id, type AS event_type, actor, repo, created_at, timestamp, response_id, position
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY response_id, position) AS rn FROM n) x
WHERE rn = 1
"""

_NUMBER_TEXT = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _ticker_number(f: str) -> str:
    t = f"json_type(body, '$.{f}')"
    s = f"json_extract_string(body, '$.{f}')"
    return (f"CASE WHEN {t} IS NULL THEN 0.0 "
            f"WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({s} AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_matches({s}, {_NUMBER_TEXT}) THEN CAST(trim({s}) AS DOUBLE) END")


_FIELDS = ("last", "bid", "ask", "high", "low", "volume")

NORMALIZE_TICKER_RESPONSES_SQL = f"""
SELECT * FROM (
  SELECT response_id, 'ticker' AS type, request_key AS pair,
         {", ".join(f"{_ticker_number(f)} AS {f}" for f in _FIELDS)},
         fetched_at AS timestamp, 'coincheck' AS source
  FROM api_responses
  WHERE feed = 'ticker' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND len(json_keys(body)) > 0) x
WHERE {" AND ".join(f"{f} IS NOT NULL" for f in _FIELDS)}
"""

_WEATHER_PATHS = {"temperature": "$.main.temp", "humidity": "$.main.humidity",
                  "pressure": "$.main.pressure", "weather": "$.weather[0].main",
                  "description": "$.weather[0].description", "wind_speed": "$.wind.speed"}

FLATTEN_WEATHER_RESPONSES_SQL = f"""
SELECT response_id, request_key AS city,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) AS humidity,
       TRY_CAST(json_extract_string(body, '$.main.pressure') AS DOUBLE) AS pressure,
       json_extract_string(body, '$.weather[0].main') AS weather,
       json_extract_string(body, '$.weather[0].description') AS description,
       TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
       fetched_at AS timestamp
FROM api_responses
WHERE feed = 'weather' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND {" AND ".join(f"json_extract(body, '{p}') IS NOT NULL" for p in _WEATHER_PATHS.values())}
"""
