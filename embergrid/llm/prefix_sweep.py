"""A sort-merge range join that matches keys to all their prefixes in a table, using built-in Spark functions.

Keys that share a prefix form an interval in sort order, and any two such intervals are nested or
disjoint. A sweep line over the sorted keys and interval endpoints can therefore track open intervals
on a stack. Every stack entry is a prefix of the current key, so its length identifies it. This lets
the stack be stored as a bitset, with a running XOR in a window function pushing and popping entries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions.binding import bind
from embergrid.llm.expressions import literal_structs
from embergrid.scaling.workspace import materialise

_MAX_RANGES = 16_384
_SAMPLES_PER_RANGE = 8
# Range partitioning uses only this many leading bytes of a key, which limits the size of the boundaries.
_BOUNDARY_KEY_BYTES = 200
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


def with_matching_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column to ``df`` listing all ``prefixes`` (``key``, ``tag``) that its ``key`` starts with.

    The stack is an array of (``length``, ``tag``), shortest first. ``df`` also needs a numeric ``row``
    column that distinguishes rows with the same key. Tags must be low-cardinality strings.

    Neither side is broadcast. Keys are partitioned into ranges of roughly equal size, each swept
    independently. Salting by ``row`` spreads a hot key across several ranges.
    """
    prefixes = prefixes.select(
        "key", F.struct(F.length("key").alias("length"), "tag").alias("level")
    )
    prefixes = materialise(prefixes.distinct())
    # The number of levels is bounded by the maximum prefix length times the number of tags.
    distinct_levels = sorted(
        row.level for row in prefixes.select("level").distinct().collect()
    )
    levels = literal_structs(distinct_levels, "length int, tag string")
    bitset_cols = [f"bits_{i}" for i in range(len(distinct_levels) // 64 + 1)]

    start = F.col("key").cast("binary")
    # 0xFF never occurs in UTF-8, so this bound sorts after every key that starts with the prefix.
    end = F.concat(start, F.lit(b"\xff"))
    row_sort_key = _salted_sort_key(start, F.xxhash64("row"))
    partitioning = _sample_range_boundaries(
        df.select(row_sort_key).union(
            prefixes.select(_salted_sort_key(start, F.xxhash64("key")))
        )
    )
    first_range = _find_range_index(_salted_sort_key(start, _LONG_MIN), *partitioning)
    last_range = _find_range_index(_salted_sort_key(end, _LONG_MAX), *partitioning)

    level = F.col("level")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), level % 64)
    endpoints = prefixes.select(
        "key",
        (F.array_position(levels, level) - 1).cast("int").alias("level"),
        F.explode(F.sequence(first_range, last_range)).alias("section"),
    ).select(
        "section",
        F.explode(F.array(start, end)).alias("at"),
        *(
            F.when(F.floor(level / 64) == i, bit_mask).alias(name)
            for i, name in enumerate(bitset_cols)
        ),
    )
    query_points = df.withColumns(
        {"section": _find_range_index(row_sort_key, *partitioning), "at": start}
    )

    sweep_window = Window.partitionBy("section").orderBy("at", F.asc_nulls_first("row"))
    sweep_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stack = F.filter(
        levels, lambda _, i: F.getbit(F.get("open", F.shiftright(i, 6)), i % 64) == 1
    )
    return (
        query_points.unionByName(endpoints, allowMissingColumns=True)
        .withColumn(
            "open",
            F.array(*(F.bit_xor(name).over(sweep_window) for name in bitset_cols)),
        )
        .filter(F.isnotnull("row"))
        .select(*df.columns, stack.alias("stack"))
    )


def _salted_sort_key(key: Column, salt: Column | int) -> Column:
    truncated_key = F.substring(key, 1, _BOUNDARY_KEY_BYTES)
    return F.struct(truncated_key.alias("head"), F.lit(salt).alias("salt")).alias(
        "place"
    )


def _sample_range_boundaries(sort_keys: DataFrame) -> tuple[Column, int]:
    """Return sorted range partition boundaries and an upper bound on their count.

    The boundaries come from a bounded sample and affect only load balancing, not correctness.
    """
    target_ranges = min(
        4 * int(sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_RANGES,
    )
    sample_size = target_ranges * _SAMPLES_PER_RANGE
    sample_modulus = sort_keys.count() // sample_size + 1
    sample = sort_keys.filter(F.pmod(F.xxhash64("place"), sample_modulus) == 0).limit(
        2 * sample_size
    )
    boundaries = F.filter(
        F.sort_array(F.collect_list("place")), lambda _, i: i % _SAMPLES_PER_RANGE == 0
    )
    boundaries_json = sample.agg(F.to_json(boundaries)).first()[0]
    return (
        F.from_json(F.lit(boundaries_json), "array<struct<head binary, salt bigint>>"),
        2 * target_ranges,
    )


def _find_range_index(
    sort_key: Column, boundaries: Column, max_boundaries: int
) -> Column:
    """Count the boundaries less than or equal to ``sort_key`` using binary search."""
    steps = F.lit(
        [1 << power for power in reversed(range(max_boundaries.bit_length()))]
    )

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= target, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return bind(sort_key, search)
