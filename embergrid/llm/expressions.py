"""Expression helpers that use only built-in Spark functions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from embergrid.functions.binding import bind


def literal_structs(rows: Iterable[tuple], schema: str) -> Column:
    """Build a literal array of structs from a short list of tuples."""
    struct_type = StructType.fromDDL(schema)
    return F.from_json(
        F.lit(json.dumps([dict(zip(struct_type.names, row)) for row in rows])),
        ArrayType(struct_type),
    )


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from a short list of tuples. Unlike ``createDataFrame``, starts no Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        F.inline(literal_structs(rows, schema))
    )


def normalise_weights(weights: Column) -> Column:
    """Scale an array of positive weights to sum to 1."""

    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return bind(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return bind(weights, divide_by_sum)


def softmax(scores: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def shift_and_exponentiate(values: Column) -> Column:
        return bind(
            F.array_max(values),
            lambda max_value: F.transform(
                values, lambda value: F.exp(value - max_value)
            ),
        )

    return normalise_weights(bind(scores, shift_and_exponentiate))


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
