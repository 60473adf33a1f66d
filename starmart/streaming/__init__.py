"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job uses a watermark, because order lines can arrive months late and must not be dropped. Aggregates
per month, product or line key live in Spark's state store. Metrics that need retractions or distinct
counts, which streaming aggregations do not support, keep their state in a table alongside the result.
"""
