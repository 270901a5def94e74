"""Spark jobs for product analytics over an app's feed and messenger event logs."""

__version__ = "0.1.0"
