"""tripkit: trip-record analytics on Spark.

Batch models (staging, a star schema, revenue and percentile reports), file
ingestion with type repair, incrementally maintained tables, data-quality
checks and event-time stream jobs over ride messages, all written as
DataFrame, Spark SQL and Structured Streaming plans.
"""

__version__ = "0.1.0"
