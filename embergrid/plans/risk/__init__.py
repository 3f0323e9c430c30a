"""Queries on fire risk by region, time and grid cell."""
