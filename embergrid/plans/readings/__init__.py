"""Queries on individual readings: parsing, filtering, scoring, region assignment and publishing."""
