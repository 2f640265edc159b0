"""DataFrame operators: market indicators, activity, weather, reports, quality, ingest."""
