"""Readers and writers for input tables, streams, logs, partitioned tables, the catalog and exports."""
