"""Weather reports over raw observations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions import scalars as X


def weather_summary(raw_obs: DataFrame, as_of: datetime, hours: float = 24) -> DataFrame:
    """Per city over the last ``hours``: counts, temperatures, means and modal conditions.

    The two modes are independent, skip NULLs and break ties towards the
    smallest text in code-point order (``mode`` with ``deterministic``).
    Cities are compared exactly; the warmest city comes first, NULL first.
    """
    recent = raw_obs.filter(X.lookback("timestamp", as_of, hours=hours))
    return (recent.groupBy("city")
            .agg(F.count(F.lit(1)).alias("data_points"),
                 X.mean("temperature").alias("avg_temperature"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.avg("humidity").alias("avg_humidity"),
                 F.avg("pressure").alias("avg_pressure"),
                 F.mode("weather", deterministic=True).alias("most_common_weather"),
                 F.mode("description", deterministic=True).alias("most_common_description"))
            .orderBy(F.col("avg_temperature").desc_nulls_first(), F.col("city").asc_nulls_last()))


def weather_trends(raw_obs: DataFrame) -> DataFrame:
    """Per city and calendar date: temperatures and humidity, and their change against a week before.

    The change is NULL unless the same city has a value exactly seven days
    earlier.  Only daily rows enter the window.
    """
    daily = raw_obs.groupBy("city", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("data_points"), X.mean("temperature").alias("avg_temperature"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg("humidity").alias("avg_humidity"))
    week_before = Window.partitionBy("city").orderBy(F.unix_date("day")).rangeBetween(-7, -7)

    def change(name):
        return F.when(F.col("day").isNotNull(), F.col(name) - F.first(name).over(week_before))

    return daily.select("*", change("avg_temperature").alias("temperature_change"),
                        change("avg_humidity").alias("humidity_change"))
