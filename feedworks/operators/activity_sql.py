"""Reference SQL (DuckDB dialect) for the activity and weather jobs, ``as_of = 2026-11-01``."""

STAGE_ACTIVITY_SQL = """
SELECT id, event_type, actor, repo, created_at, timestamp, ingested_at,
       split_part(repo, '/', 1) AS org_name, split_part(repo, '/', 2) AS repo_name
FROM dev_events
"""

#: Days on which each developer was active.
DEVELOPER_DAYS = "SELECT DISTINCT CAST(created_at AS DATE) AS activity_date, actor FROM dev_events"

TOP_DEVELOPERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_events DESC, actor ASC NULLS LAST) AS INTEGER) AS rank,
       actor, active_days, total_events, unique_repos
FROM (SELECT actor, count(DISTINCT CAST(created_at AS DATE)) AS active_days, count(*) AS total_events,
             count(DISTINCT repo) AS unique_repos
      FROM dev_events WHERE created_at > TIMESTAMP '2026-10-25 00:00:00' GROUP BY actor) a
ORDER BY total_events DESC, actor ASC NULLS LAST LIMIT 100
"""

WEATHER_SUMMARY_SQL = """
WITH r AS (SELECT * FROM weather_obs WHERE timestamp > TIMESTAMP '2026-10-31 00:00:00'),
mw AS (SELECT city, weather FROM (
         SELECT city, weather, row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, weather) AS rn
         FROM r WHERE weather IS NOT NULL GROUP BY city, weather) x WHERE rn = 1),
md AS (SELECT city, description FROM (
         SELECT city, description,
                row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, description) AS rn
         FROM r WHERE description IS NOT NULL GROUP BY city, description) x WHERE rn = 1),
a AS (SELECT city, count(*) AS data_points, avg(temperature) AS avg_temperature,
             min(temperature) AS min_temperature, max(temperature) AS max_temperature,
             avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure
      FROM r GROUP BY city)
SELECT a.*, mw.weather AS most_common_weather, md.description AS most_common_description
FROM a LEFT JOIN mw ON a.city IS NOT DISTINCT FROM mw.city
       LEFT JOIN md ON a.city IS NOT DISTINCT FROM md.city
ORDER BY avg_temperature DESC NULLS FIRST
"""

DEVELOPER_ACTIVITY_SQL = """
SELECT CAST(created_at AS DATE) AS activity_date, actor, count(DISTINCT id) AS total_events,
       count(DISTINCT repo) AS unique_repos,
       count(DISTINCT id) FILTER (WHERE event_type = 'PushEvent') AS push_events,
       count(DISTINCT id) FILTER (WHERE event_type = 'PullRequestEvent') AS pr_events,
       count(DISTINCT id) FILTER (WHERE event_type = 'IssuesEvent') AS issue_events
FROM dev_events GROUP BY ALL
"""

ACTIVITY_TRENDS_SQL = """
WITH e AS (SELECT CAST(created_at AS DATE) AS day, actor FROM dev_events WHERE created_at IS NOT NULL),
t AS (SELECT day, count(*) AS total_events, count(DISTINCT actor) AS active FROM e GROUP BY day),
f AS (SELECT day, count(*) AS new FROM (SELECT actor, min(day) AS day FROM e WHERE actor IS NOT NULL GROUP BY actor) GROUP BY day),
r AS (SELECT t.day, count(DISTINCT actor) AS recent FROM t JOIN e ON e.day BETWEEN t.day - 29 AND t.day GROUP BY t.day)
SELECT t.day AS activity_date, t.total_events, t.active AS active_developers, coalesce(f.new, 0) AS new_developers,
       r.recent AS active_developers_30d, (t.total_events - w.total_events) / w.total_events * 100 AS events_change
FROM t JOIN r ON r.day = t.day LEFT JOIN f ON f.day = t.day LEFT JOIN t w ON w.day = t.day - 7
"""
