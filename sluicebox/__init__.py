"""Sluicebox: Spark jobs that process an online shop's raw data into bronze, silver and gold."""

__version__ = "0.1.0"
