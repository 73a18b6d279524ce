"""Log monitoring on Spark: turns raw logs into classified events, tiered storage and dashboards."""

__version__ = "0.1.0"
