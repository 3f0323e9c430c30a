"""Exact per-group quantiles, computed without collecting a whole group in one task."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType

from embergrid.functions.binding import reusable
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise_with_metrics

SKETCH_ACCURACY = 10_000
# Below this many values the sketch's rank error is under one half, so it is exact.
_EXACT_COUNT_THRESHOLD = SKETCH_ACCURACY // 2
_BINS = 16_384


class Quantile(NamedTuple):
    """The value of ``column`` at ascending rank ``ceil(n * percent / 100)``, aliased as ``name``."""

    name: str
    column: str
    percent: int = 50


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[Quantile],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per group with its ``keys``, exact ``quantiles`` and additional ``aggregates``.

    One pass with a mergeable sketch resolves all groups with fewer than 5,000 values. For larger
    groups the sketch gives a bracket (lower and upper bounds), which histogram passes narrow to a
    single value; one extra pass is usually enough. Both steps use map-side partial aggregation, so
    task load is independent of group size.

    Nulls are ignored. All quantile columns must have the same numeric type.
    """
    of_longs = rows.schema[quantiles[0].column].dataType == LongType()
    # Spark builds sketches with sort-based aggregation, which is fast with a high-cardinality first key.
    groups = rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
    has_unresolved = F.exists(F.array(*(q.name for q in quantiles)), _is_unresolved)
    sketch_df, metrics = materialise_with_metrics(
        groups.agg(*(_bracket(q, of_longs) for q in quantiles), *aggregates).drop(
            "_hash"
        ),
        unsettled=F.bool_or(has_unresolved),
    )
    if not metrics["unsettled"]:
        return sketch_df.withColumns({q.name: F.col(q.name)["low"] for q in quantiles})

    brackets = F.posexplode(F.array(*(q.name for q in quantiles))).alias(
        "_which", "_bracket"
    )
    rows = _prefilter_unresolved_groups(rows, sketch_df.filter(has_unresolved), keys)
    values = rows.select(
        *keys, F.array(*(q.column for q in quantiles)).alias("_values")
    )
    resolved_df = _settle(values, sketch_df.select(*keys, brackets), keys)
    quantiles_df = resolved_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_which", "_bracket.low"))).alias(
            "_answers"
        )
    )
    exact_columns = {
        q.name: F.coalesce(F.try_element_at("_answers", F.lit(i)), F.col(q.name)["low"])
        for i, q in enumerate(quantiles)
    }
    return (
        look_up(sketch_df, quantiles_df, keys, "left")
        .withColumns(exact_columns)
        .drop("_answers")
    )


def _prefilter_unresolved_groups(
    rows: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter rows to the groups' min/max range of each numeric key, allowing predicate pushdown."""
    numeric_keys = [
        key for key in keys if isinstance(rows.schema[key].dataType, NumericType)
    ]
    if numeric_keys:
        key_ranges = groups_df.agg(
            *(F.struct(F.min(key), F.max(key)) for key in numeric_keys)
        ).first()
        for key, (min_value, max_value) in zip(numeric_keys, key_ranges):
            rows = rows.filter(F.col(key).between(min_value, max_value) | F.isnull(key))
    return rows


def _is_unresolved(bracket: Column) -> Column:
    return bracket["low"] < bracket["high"]


@reusable
def _bracket(quantile: Quantile, of_longs: bool) -> Column:
    """Build an aggregate expression for the quantile's target rank and its lower and upper bounds."""
    fraction = quantile.percent / 100
    margin = 2 / SKETCH_ACCURACY
    # The sketch rounds fraction * n up; the epsilon stops floating-point error from adding a rank.
    fractions = [
        min(max(fraction + offset, 0.0), 1.0) for offset in (-margin, -1e-9, margin)
    ]
    estimates = F.percentile_approx(quantile.column, fractions, SKETCH_ACCURACY)
    n = F.count(quantile.column)
    index_offset = (n >= _EXACT_COUNT_THRESHOLD).cast("int")
    low = F.get(estimates, 1 - index_offset)
    high = F.get(estimates, 1 + index_offset)
    if of_longs:
        # Widen the bounds: the sketch stores doubles, which lose precision for very large integers.
        low = low - F.shiftright(F.abs(low), 52)
        high = high + F.shiftright(F.abs(high), 52)
    rank = F.greatest(F.ceil(n * quantile.percent / 100), F.lit(1))
    return F.struct(rank.alias("rank"), low.alias("low"), high.alias("high")).alias(
        quantile.name
    )


def _settle(values: DataFrame, brackets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow the unresolved brackets until each converges to a single value."""
    unresolved = _is_unresolved(F.col("_bracket"))
    resolved_dfs = []
    while True:
        brackets, metrics = materialise_with_metrics(
            _narrow_brackets(values, brackets.filter(unresolved), keys),
            unsettled=F.bool_or(unresolved),
        )
        resolved_dfs.append(brackets.filter(~unresolved))
        if not metrics["unsettled"]:
            return reduce(DataFrame.unionByName, resolved_dfs)


def _narrow_brackets(
    values: DataFrame, brackets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each bracket to the min and max of the histogram bin containing its target rank."""
    value = F.col("_value")
    low = F.col("_bracket.low")
    high = F.col("_bracket.high")
    bin_number = (
        F.when(value < low, -2)
        .when(value > high, _BINS + 2)
        .when(value == low, -1)
        .when(value == high, _BINS + 1)
        .otherwise(F.floor((value - low) / (high - low) * _BINS))
    )
    histogram_df = (
        look_up(values, brackets, keys)
        .withColumn("_value", F.get("_values", F.col("_which")))
        .filter(value.isNotNull())
        .groupBy(
            *keys,
            "_which",
            F.col("_bracket.rank").alias("_rank"),
            bin_number.alias("_bin"),
        )
        .agg(
            F.count("*").alias("_n"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
    )
    cumulative_count = F.sum("_n").over(
        Window.partitionBy(*keys, "_which").orderBy("_bin")
    )
    bracket = F.struct(
        *(F.col(f"_{field}").alias(field) for field in ("rank", "low", "high"))
    )
    return (
        histogram_df.withColumn("_last_rank", cumulative_count)
        .filter(
            F.col("_rank").between(
                F.col("_last_rank") - F.col("_n") + 1, F.col("_last_rank")
            )
        )
        .select(*keys, "_which", bracket.alias("_bracket"))
    )
