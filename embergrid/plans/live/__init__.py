"""Streaming queries that monitor conditions and raise alerts."""
