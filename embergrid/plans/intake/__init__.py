"""Queries for ingesting records and auditing ingestion."""
