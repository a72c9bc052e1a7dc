"""Health-survey preparation, risk models, scoring and monitoring on Apache Spark."""

__version__ = "0.1.0"
