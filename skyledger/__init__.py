"""Weather telemetry on Spark: ingest forecast responses, build reports and serve queries."""

__version__ = "0.1.0"
