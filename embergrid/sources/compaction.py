"""Compaction of the small files produced by appends."""

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from embergrid.scaling.joins import null_safe_join
from embergrid.scaling.workspace import materialise
from embergrid.sources.partitioned import PartitionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def file_counts(table: PartitionedTable) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per partition, using only file metadata."""
    return (
        table.read_files()
        .groupBy(*table.partition_by)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    )


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition that has more files than its size requires, leaving rows unchanged.

    After an interruption, the next run first completes the pending swap. Returns each
    partition's ``files_before`` and ``files_after``.
    """
    table.recover()
    keys = table.partition_by
    before_df = materialise(file_counts(table))
    target_file_count = F.ceil(F.col("bytes") / target_bytes)
    fragmented_df = before_df.filter(F.col("files") > target_file_count)
    if targets := dict(
        fragmented_df.select(table.partition_name(), target_file_count).collect()
    ):
        table.rewrite(
            table.read(list(targets)),
            partial(_repartition_by_output_file, table, targets),
        )
    return null_safe_join(
        before_df.select(*keys, F.col("files").alias("files_before")),
        materialise(
            file_counts(table).select(*keys, F.col("files").alias("files_after"))
        ),
        keys,
        "inner",
    )


def _repartition_by_output_file(
    table: PartitionedTable, targets: dict[str, int], rows: DataFrame
) -> DataFrame:
    """Hash each table partition's rows across a dedicated range of tasks, one per output file."""
    task_ranges = pa.table(
        {
            "_partition": list(targets),
            "_files": list(targets.values()),
            "_end": list(accumulate(targets.values())),
        }
    )
    hashable_cols = [
        field.name for field in rows.schema if not isinstance(field.dataType, MapType)
    ]
    task_id = (
        F.col("_end")
        - 1
        - F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), "_files")
    )
    return (
        rows.withColumn("_partition", table.partition_name())
        .join(F.broadcast(table.spark.createDataFrame(task_ranges)), "_partition")
        .repartitionById(sum(targets.values()), task_id.cast("int"))
        .select(*table.columns)
    )
