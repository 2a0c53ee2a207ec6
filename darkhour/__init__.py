"""County-hour power-outage labels from ingested utility outage maps, built on Spark."""

__version__ = "0.1.0"
