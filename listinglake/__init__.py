"""A Spark warehouse, catalog and analytics toolkit for an auto parts marketplace."""

__version__ = "0.1.0"
