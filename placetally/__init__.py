"""Collect, load, rank and monitor cafe and restaurant counts by city with Apache Spark."""

__version__ = "0.1.0"
