"""Text preprocessing for language-model training: filtering, deduplication, tokenisation and sharding.

Operators take and return DataFrames. They read only their documented columns, so extra input columns
never collide with internal ones. Ids may have any orderable type and are passed through.
"""
