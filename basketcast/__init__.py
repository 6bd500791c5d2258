"""Repeat-purchase analytics and next-basket prediction on Apache Spark."""

__version__ = "0.1.0"
