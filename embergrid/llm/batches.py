"""Helpers for running vectorised Arrow UDFs over size-limited batches."""

import sys
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from embergrid.functions.binding import as_column, expand_struct

BATCH_BYTES = 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def text_of(column: Column | str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with "" and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES`, unless the session already configures a limit.

    A kernel's working memory is tens of times its input size, so Spark's default is too large.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: DataType | str
) -> Callable:
    """Wrap a kernel over Arrow arrays as a UDF. Nested calls to these UDFs run in one Python worker."""
    limit_arrow_batch_size(spark)

    def run_kernel(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    return F.arrow_udf(run_kernel, return_type)


def make_struct_udf(
    spark: SparkSession, kernel: Callable[..., Sequence], schema: str
) -> Callable:
    """Like :func:`make_arrow_udf`, for a kernel that returns one array or list per field of ``schema``."""
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def build_struct(*arrays: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(kernel(*arrays), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    return make_arrow_udf(spark, build_struct, return_type)


def apply_kernel(
    spark: SparkSession, kernel: Callable[..., Sequence], schema: str, *inputs: Column
) -> Column:
    """Apply a kernel with :func:`make_struct_udf` and expand its fields into columns for a ``select``.

    Other columns stay in the JVM, and filters on them are still pushed down to the scan.
    """
    return expand_struct(make_struct_udf(spark, kernel, schema)(*inputs))
