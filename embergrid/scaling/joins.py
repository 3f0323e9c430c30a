"""Skew-resistant joins. Join keys are compared with null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from embergrid.scaling.workspace import materialise, materialise_with_metrics

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 1_000_000
# Any key ranked beyond this limit has under 1/100,000 of the rows, less than one task's share.
_MAX_SALTED_KEYS = 100_000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    never_null: bool = False,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    ``never_null`` uses plain equality, so Spark builds a much smaller hash table for a single integer key.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = ((F.col(key), F.col(alias)) for key, alias in right_aliases.items())
    conditions = [
        lhs == rhs if never_null else lhs.eqNullSafe(rhs) for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def materialise_and_check_size(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialised table and whether it is small enough to broadcast."""
    row_bytes = F.lit(16 + 8 * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    table, metrics = materialise_with_metrics(table, size=F.sum(row_bytes))
    return table, (metrics["size"] or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise the table and add a broadcast hint if its measured size is within the threshold."""
    table, can_broadcast = materialise_and_check_size(table)
    return F.broadcast(table) if can_broadcast else table


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    never_null: bool = False,
) -> DataFrame:
    """Inner- or left-join possibly skewed ``rows`` to a lookup ``table`` with few rows per key.

    Uses a broadcast join if the table's measured size allows it, otherwise a :func:`salted_join`.
    """
    table, can_broadcast = materialise_and_check_size(table)
    if can_broadcast:
        return null_safe_join(rows, F.broadcast(table), keys, how, never_null)
    return salted_join(rows, table, keys, how, rows_per_salt)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Shuffle-join, salting each hot key of ``rows`` into buckets of about ``rows_per_salt`` rows.

    If ``table`` already has a column with each key's row count, pass its name as ``rows_per_key``.
    ``table`` is then scanned twice instead of ``rows``.
    """
    count_source_df, n_rows = rows, F.count("*")
    if rows_per_key:
        count_source_df = table.filter(F.col(rows_per_key) > rows_per_salt)
        n_rows = F.max(rows_per_key)
    hot_keys = F.broadcast(
        materialise(
            count_source_df.groupBy(*keys)
            .agg(F.ceil(n_rows / rows_per_salt).alias("_salts"))
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # Hashing the partition ID spreads duplicate rows; unlike a random salt, it is stable across retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), n_salts)
    salted_rows = (
        null_safe_join(rows, hot_keys, keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    salted_table = (
        null_safe_join(table, hot_keys, keys, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop("_salts")
    )
    return null_safe_join(salted_rows, salted_table, [*keys, "_salt"], how).drop(
        "_salt"
    )
