"""Daily developer activity on a few rows whose result is worked out by hand."""

from datetime import date, datetime

from feedworks.operators.activity import developer_activity


def test_developer_activity_counts_ids_repositories_and_types_once(spark):
    day, next_day = datetime(2026, 10, 1, 23, 59, 59), datetime(2026, 10, 2)
    rows = [("1", "PushEvent", "ann", "o/a", day), ("1", "PushEvent", "ann", "o/a", day),
            ("2", "PullRequestEvent", "ann", "o/b", day), ("3", "WatchEvent", "ann", None, day),
            ("4", "IssuesEvent", "ann", "o/a", next_day), ("5", None, None, "o/a", next_day), ("6", "PushEvent", "bo", "o/a", None)]
    staged = spark.createDataFrame(rows, "id string, event_type string, actor string, repo string, created_at timestamp_ntz")
    got = {tuple(r) for r in developer_activity(staged).collect()}
    assert got == {(date(2026, 10, 1), "ann", 3, 2, 1, 1, 0), (date(2026, 10, 2), "ann", 1, 1, 0, 0, 1),
                   (date(2026, 10, 2), None, 1, 1, 0, 0, 0), (None, "bo", 1, 1, 1, 0, 0)}
