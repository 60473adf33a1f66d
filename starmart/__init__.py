"""Sales analytics on Spark: from a star schema to dashboard-ready tables."""

__version__ = "0.1.0"
