"""An index of the IDs a job has written, used to deduplicate retries without scanning the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.scaling.joins import broadcast_if_small
from embergrid.sources.partitioned import PartitionedTable

# Limit on the IDs pushed down to the scan. With more, hardly any row groups could be skipped anyway.
_MAX_PROBED_IDS = 10_000
_FILE_OPTIONS = {
    "parquet.bloom.filter.enabled#id_hash": "true",
    "parquet.bloom.filter.fpp#id_hash": "0.000001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.block.size": str(4 * 1024 * 1024),
}


class SeenIds:
    """An LSM-style index of IDs, sorted by hash and stored in Parquet with Bloom filters.

    Tiers merge like a binary counter: after ``n`` micro-batches there is one for each set bit of ``n``.
    A lookup therefore reads about ``log n`` partitions, and each ID is rewritten about ``log n`` times.
    """

    def __init__(self, spark: SparkSession, output: str, id_column: str) -> None:
        schema = f"id_hash bigint, {id_column} string, tier int"
        self._table = PartitionedTable(
            spark,
            f"{output}/_ids",
            schema,
            ["tier"],
            rebalance=False,
            file_options=_FILE_OPTIONS,
        )
        self._column = id_column

    def among(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the IDs in ``df`` that were added by micro-batches before ``batch_id``."""
        ids_df = df.select(self._column)
        seen_df = self._table.read(_tier_partitions(batch_id))
        if (
            batch_id
            and 0
            < len(
                hashes := ids_df.select(F.xxhash64(self._column)).take(_MAX_PROBED_IDS)
            )
            < _MAX_PROBED_IDS
        ):
            seen_df = seen_df.filter(
                f"id_hash IN ({', '.join(f'{value}L' for (value,) in hashes)})"
            )
        return seen_df.select(self._column).join(
            broadcast_if_small(ids_df), self._column, "left_semi"
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's IDs, retaining the tiers it was checked against so it can be replayed."""
        tier = (batch_id ^ (batch_id + 1)).bit_length() - 1
        ids_df = (
            self._table.read(_tier_partitions((1 << tier) - 1))
            .select(self._column)
            .union(df.select(self._column))
        )
        hashed_df = ids_df.withColumns(
            {"id_hash": F.xxhash64(self._column), "tier": F.lit(tier)}
        )
        self._table.replace_partitions(hashed_df.orderBy("id_hash"))


def _tier_partitions(batch_count: int) -> list[str]:
    return [
        f"tier={bit}"
        for bit in range(batch_count.bit_length())
        if batch_count >> bit & 1
    ]
