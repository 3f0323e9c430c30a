"""Queries that build, store and maintain the regional summary."""
