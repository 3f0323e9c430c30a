"""Queries on individual stations and their sensors."""
