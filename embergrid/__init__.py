"""Batch and streaming fire-weather analytics for sensor networks, built on PySpark."""

__version__ = "0.1.0"
