"""Schemas and batch and streaming readers for the sensor network's six input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from embergrid.sources import files

SCHEMAS = {
    "readings": (
        "timestamp_text string, latitude double, longitude double, "
        "temperature double, humidity double, wind_speed double"
    ),
    "stream_records": (
        "sequence_no bigint, arrival_time timestamp, partition_key string, payload string"
    ),
    "agent_log_lines": "log_file string, line_no bigint, producer_id bigint, line_text string",
    "delivery_batches": (
        "invocation_id bigint, invoked_at timestamp, "
        "records array<struct<recordId string, data string>>"
    ),
    "file_notifications": (
        "notification_id bigint, sent_at timestamp, records array<struct<s3 struct<"
        "bucket struct<name string>, object struct<key string, size bigint>>>>"
    ),
    "stations": "station_id bigint, producer_id bigint, latitude double, longitude double",
}
# For these tables, decoding a row costs far more than shuffling it.
_ENCODED_TABLES = (
    "stream_records",
    "agent_log_lines",
    "delivery_batches",
    "file_notifications",
)


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source ``path`` is a single file that would leave most cores idle."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        files.is_file(spark, path)
        and 2 * files.count_row_groups(spark, path) < parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df


def _repartition_if_encoded(df: DataFrame, path: str, table: str) -> DataFrame:
    return repartition_single_file(df, path) if table in _ENCODED_TABLES else df


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of ``table``."""
    return _repartition_if_encoded(
        spark.read.schema(SCHEMAS[table]).parquet(path), path, table
    )


def stream_parquet(
    spark: SparkSession, path: str, table: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream a Parquet file or folder, oldest file first. ``options`` are passed to the reader."""
    pattern = path
    if files.is_file(spark, path):
        # The file stream source only accepts folders and globs, so express a single file as a glob.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        pattern = f"{folder}/{{{name}}}"
    df = (
        spark.readStream.schema(SCHEMAS[table])
        .options(**options or {})
        .parquet(pattern)
    )
    return _repartition_if_encoded(df, path, table)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir`` as a batch DataFrame."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir`` as a streaming DataFrame."""
    return stream_parquet(spark, f"{data_dir}/{table}.parquet", table)
