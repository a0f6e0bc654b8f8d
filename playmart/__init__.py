"""A listening-activity data mart on Spark: ingestion, star schema, audits, reports and streaming."""

__version__ = "0.1.0"
