"""Utilities that keep jobs balanced and fault-tolerant regardless of data skew."""
