"""Load, profile, chart and classify large tables on Apache Spark."""

__version__ = "0.1.0"
