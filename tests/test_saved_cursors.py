"""Replication runs that go on from the saved cursor, on a few rows worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from feedworks.operators import parallel
from feedworks.plans import replication_jobs as J
from feedworks.sources.lake import lake_staging_weather


def test_runs_continue_from_the_saved_cursor(spark, scratch):
    at = lambda hour, minute=0: datetime(2026, 10, 31, hour, minute)
    rows = [(1, at(9, 54), at(9, 54)), (2, at(9, 56), at(9, 57)), (3, at(9, 55), at(10, 30)), (4, at(10, 30), at(10, 30)), (5, None, at(9))]
    raw = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz, created_at timestamp_ntz").selectExpr(
        "*", "'x' AS city", "1 AS temperature", "2 AS humidity", "'' AS description")
    folder = f"{scratch}/saved_cursors"
    for run_at in (at(10), at(10), at(11), at(11)):
        J.copy_new_rows(raw, "created_at", lake_staging_weather, folder, run_at)
    got = {(r["id"], r["run_at"], r["new_cursor"]) for r in J.staged_rows(spark, folder).collect()}
    assert got == {(2, at(10), at(9, 56)), (4, at(11), at(10, 30))}
    assert J.staged_rows(spark, folder).count() == 2
    for _ in range(2):  # the second repair finds nothing to add
        J.add_missed_rows(raw, "created_at", lake_staging_weather, folder, (at(10), at(11)))
    repaired = J.staged_rows(spark, folder, "repaired")
    assert sorted((r["id"], r["missed_at"]) for r in repaired.collect()) == [(1, at(10)), (3, at(11)), (5, at(10))]
    assert J.saved_cursor(spark, folder) == at(10, 30)
    J.copy_new_rows(raw, "created_at", lake_staging_weather, folder, at(12))
    assert J.staged_rows(spark, folder).count() == 2


def test_repair_deals_rows_to_more_tasks_as_they_grow(spark, scratch, monkeypatch):
    monkeypatch.setattr(parallel, "TASK_ROWS", 100)
    at = datetime(2026, 10, 31)
    # Made-up observations: every second one has no time, so replication never copies it.
    raw = spark.range(2000).selectExpr("id", "IF(id % 2 = 0, TIMESTAMP_NTZ '2026-10-31', NULL) AS timestamp", "TIMESTAMP_NTZ '2026-10-31' AS created_at",
                                       "'x' AS city", "1 AS temperature", "2 AS humidity", "'' AS description")
    J.copy_new_rows(raw, "created_at", lake_staging_weather, scratch, at)
    J.add_missed_rows(raw, "created_at", lake_staging_weather, scratch, (at,))
    files = J.staged_rows(spark, scratch, "repaired").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 1000
    assert max(r["count"] for r in files) < 100


def test_all_feeds_are_copied_once(spark, sf001):
    rows = J.replicate_from_saved_cursors(spark, sf001)
    assert {r["feed"] for r in rows.select("feed").distinct().collect()} == {"crypto", "github", "weather"}
    assert rows.count() == rows.select("feed", "id").distinct().count()


def test_copied_and_repaired_rows_are_all_rows_once(spark, odd):
    added = J.repair_lake_staging(spark, odd)
    copied = J.replicate_from_saved_cursors(spark, odd)
    for feed, (table, inserted, _) in J.FEEDS.items():
        seen = spark.read.parquet(f"{odd}/{table}.parquet").filter(f"{inserted} <= TIMESTAMP_NTZ '2026-11-01 00:00:00'")
        both = added.filter(added["feed"] == feed).select("id").union(copied.filter(copied["feed"] == feed).select("id"))
        assert sorted(r["id"] for r in both.collect()) == sorted(str(r["id"]) for r in seen.select("id").collect())
