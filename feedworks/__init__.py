"""feedworks: market, developer-activity and weather feed pipelines on Spark.

The package turns raw feed tables (market ticks, developer events, weather
observations) and raw broker messages into validated raw tables, lake copies,
marts, reports and data-quality checks.  Every job is a plain
``DataFrame -> DataFrame`` function so that batch runs and Structured
Streaming ``foreachBatch`` refreshes share one implementation.
"""

__all__ = ["session", "schemas"]
