"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import duckdb
import pytest

from feedworks.operators import activity_sql, ingest_sql, market_sql, reports_sql
from feedworks.plans import jobs, serving_sql, stream_jobs
from feedworks.sources import lake_sql, responses_sql
from tests.frames import assert_same_rows

TABLES = ("ticks", "old_ticks", "dev_events", "weather_obs", "feed_messages", "api_responses")


def _reference_sql(modules, runner):
    out = {}
    for mod in modules:
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(runner, name[:-4].lower()):
                out[name[:-4].lower()] = getattr(mod, name)
    return out


REFERENCE = _reference_sql((market_sql, activity_sql, reports_sql, lake_sql, responses_sql, ingest_sql,
                            serving_sql), jobs)
# Once all input is processed, a stream returns what its batch job does.
STREAM_REFERENCE = {
    "stream_price_summary": market_sql.PRICE_SUMMARY_SQL,
    "stream_freshness": reports_sql.SOURCE_FRESHNESS_SQL,
    "stream_quality_report": reports_sql.QUALITY_REPORT_SQL,
    "stream_weather_summary": activity_sql.WEATHER_SUMMARY_SQL,
    "stream_top_developers": activity_sql.TOP_DEVELOPERS_SQL,
    "stream_ticks_to_lake": lake_sql.LAKE_STAGING_TICKS_SQL,
    "stream_activity_to_lake": lake_sql.LAKE_STAGING_ACTIVITY_SQL,
    "stream_weather_to_lake": lake_sql.LAKE_STAGING_WEATHER_SQL,
    "ingest_tick_stream": ingest_sql.INGEST_TICK_STREAM_SQL,
    "ingest_activity_stream": ingest_sql.INGEST_ACTIVITY_STREAM_SQL,
    "ingest_weather_stream": ingest_sql.INGEST_WEATHER_STREAM_SQL,
    "stream_hourly_market_analytics": market_sql.HOURLY_MARKET_ANALYTICS_SQL,
    "stream_stage_ticks": market_sql.STAGE_TICKS_SQL,
    "stream_developer_activity": activity_sql.DEVELOPER_ACTIVITY_SQL,
}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


ARGUMENTS = {"incremental_extract_ticks": {"cursor": "2026-10-31 12:00:00"}}


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001, **ARGUMENTS.get(name, {})).collect()
    expected = _duck(sf001).execute(REFERENCE[name]).fetchall()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", sorted(STREAM_REFERENCE))
def test_stream_job_matches_reference_sql(spark, odd, name):
    got = getattr(stream_jobs, name)(spark, odd).collect()
    expected = _duck(odd).execute(STREAM_REFERENCE[name]).fetchall()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_odd_tables_match_reference_sql(spark, odd, name):
    got = getattr(jobs, name)(spark, odd, **ARGUMENTS.get(name, {})).collect()
    expected = _duck(odd).execute(REFERENCE[name]).fetchall()
    assert_same_rows(got, expected)
