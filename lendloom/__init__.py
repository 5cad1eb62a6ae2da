"""Credit-risk features, audits, models and streams on Apache Spark."""

__version__ = "0.1.0"
