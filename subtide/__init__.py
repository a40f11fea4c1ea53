"""Subtide: a Spark warehouse and metrics library for subscription businesses."""

__version__ = "0.1.0"
