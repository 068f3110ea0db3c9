"""Game-library analytics on Spark: from raw API responses to data marts, reports and models."""

__version__ = "0.1.0"
