"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output folder, which also holds its checkpoint, so a
rerun resumes where the job stopped. By default a job processes the available data and returns. Given
a trigger interval in ``every``, such as ``"10 seconds"``, it runs until its query is stopped.
"""
