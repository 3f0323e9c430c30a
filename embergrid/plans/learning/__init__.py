"""Queries that train models on the readings."""
