"""A retail order warehouse on Spark that builds a star schema and sales reports from CSV files."""

__version__ = "0.1.0"
