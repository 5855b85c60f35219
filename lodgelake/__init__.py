"""Lodgelake turns crawled hotel pages into a clean silver table and gold reports using Apache Spark."""

__version__ = "0.1.0"
