"""Developer activity: staging, the daily activity mart and the weekly top list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import scalars as X
from feedworks.operators.joins import join_null_safe

ACTIVITY_COLUMNS = ["id", "event_type", "actor", "repo", "created_at", "timestamp", "ingested_at"]


def stage_activity(raw_events: DataFrame) -> DataFrame:
    """Raw events plus ``org_name`` and ``repo_name``, parts 1 and 2 of ``repo`` split on '/'."""
    return raw_events.select(*ACTIVITY_COLUMNS,
                             F.split_part("repo", F.lit("/"), F.lit(1)).alias("org_name"),
                             F.split_part("repo", F.lit("/"), F.lit(2)).alias("repo_name"))


COUNTED_TYPES = {"push_events": "PushEvent", "pr_events": "PullRequestEvent",
                 "issue_events": "IssuesEvent"}


def developer_activity(staged: DataFrame) -> DataFrame:
    """Per calendar date of ``created_at`` and actor: distinct events, repos and typed events.

    Distinct counting is done by pre-aggregation instead of five distinct
    aggregates (which Spark would run by copying every row five times): one
    aggregation by ``(date, actor, id)`` keeps each id once with flags for
    its event types, one by ``(date, actor, repo)`` keeps each repository
    once, and the two small results are joined.  Both first shuffles are keyed
    by id or repo as well, so a very active actor is spread over many tasks.
    """
    d = F.to_date("created_at").alias("activity_date")
    base = staged.select(d, "actor", "id", "repo", "event_type")
    keys = ["activity_date", "actor"]
    per_id = (base.groupBy(*keys, "id")
              .agg(*[F.max(F.col("event_type") == t).alias(name)
                     for name, t in COUNTED_TYPES.items()]))
    ids = per_id.groupBy(*keys).agg(
        F.count("id").alias("total_events"),
        *[F.count_if(F.col("id").isNotNull() & F.coalesce(F.col(name), F.lit(False))).alias(name)
          for name in COUNTED_TYPES])
    repos = (base.filter(F.col("repo").isNotNull()).select(*keys, "repo").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("unique_repos")))
    out = join_null_safe(ids, repos, keys, "left")
    return out.select("activity_date", "actor", "total_events",
                      F.coalesce("unique_repos", F.lit(0)).cast("bigint").alias("unique_repos"),
                      *COUNTED_TYPES)


def top_developers(raw_events: DataFrame, as_of: datetime, days: int = 7, k: int = 100) -> DataFrame:
    """The k actors with most events after ``as_of - days``, with active days and repos."""
    recent = raw_events.filter(X.lookback("created_at", as_of, days=days))
    per_actor = recent.groupBy("actor").agg(
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("repo").alias("unique_repos"))
    order = [F.col("total_events").desc(), F.col("actor").asc_nulls_last()]
    top = per_actor.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "actor", "active_days", "total_events", "unique_repos")


def repository_insights(staged: DataFrame) -> DataFrame:
    """Per repository over all history: events by kind, contributors, active days, leading contributor.

    Events are first counted per contributor and dates are made distinct per
    repository, so a repository with a large share of all events reaches its
    last task as a few rows.  The leading contributor has the most events,
    ties go to the smallest name, and unknown actors never lead.
    """
    keys = ["org_name", "repo_name"]
    per_actor = staged.groupBy(*keys, "actor").agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in COUNTED_TYPES.items()],
        F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    leader = F.min(F.when(F.col("actor").isNotNull(), F.struct((-F.col("events")).alias("less"), "actor")))
    totals = per_actor.groupBy(*keys).agg(
        F.sum("events").alias("total_events"), *[F.sum(name).alias(name) for name in COUNTED_TYPES],
        F.count("actor").alias("contributors"), F.min("first").alias("first_event"),
        F.max("last").alias("last_event"), leader.alias("leader"))
    days = (staged.select(*keys, F.to_date("created_at").alias("day")).filter("day IS NOT NULL").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("days")))
    return join_null_safe(totals, days, keys, "left").select(
        *keys, "total_events", *COUNTED_TYPES, "contributors", F.coalesce("days", F.lit(0)).cast("bigint").alias("active_days"),
        "first_event", "last_event", F.col("leader.actor").alias("top_contributor"),
        (-F.col("leader.less")).alias("top_contributor_events"))


#: Days, the day itself included, over which a developer counts as recently active.
ACTIVE_DAYS = 30


def activity_trends(raw_events: DataFrame) -> DataFrame:
    """Per date of ``created_at``: events, active and new developers, and the change against the week before.

    ``active_developers_30d`` counts each developer once who was active on the date or
    in the 29 days before.  An active day covers the following days until the
    developer's next active day, 30 at most, so these spans never overlap: the
    count is a running total of spans that begin and end, over one row per day.
    Events without a creation time are left out, and unknown actors count as
    events only.
    """
    days = (raw_events.filter(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"), "actor").agg(F.count(F.lit(1)).alias("events")))
    in_time = Window.partitionBy("actor").orderBy("day")
    known = F.col("actor").isNotNull().cast("int")
    spans = days.select("day", "events", known.alias("active"),
                        F.when(F.lag("day").over(in_time).isNull(), known).otherwise(0).alias("new"),
                        F.least(F.date_add("day", ACTIVE_DAYS), F.lead("day").over(in_time)).alias("end"))
    steps = F.array(F.struct("day", "events", "active", "new", F.col("active").alias("step")),
                    F.struct(F.col("end").alias("day"), F.lit(None).cast("bigint").alias("events"), F.lit(0).alias("active"),
                             F.lit(0).alias("new"), (-F.col("active")).alias("step")))
    daily = (spans.select(F.inline(steps)).groupBy(F.col("day").alias("activity_date"))
             .agg(F.sum("events").alias("total_events"), F.sum("active").alias("active_developers"),
                  F.sum("new").alias("new_developers"), F.sum("step").alias("step")))
    by_day = Window.orderBy(F.unix_date("activity_date"))
    week_before = F.first("total_events").over(by_day.rangeBetween(-7, -7))
    return (daily.select("activity_date", "total_events", "active_developers", "new_developers",
                         F.sum("step").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("active_developers_30d"),
                         X.pct_change(F.col("total_events"), week_before).alias("events_change"))
            .filter(F.col("total_events").isNotNull()))
