"""Queries driven by file arrival notifications."""
