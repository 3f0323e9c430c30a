"""JSON Lines logs of keyed envelopes, the format in which producers deliver readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embergrid.functions.payloads import ENVELOPE_SCHEMA, encode_payload
from embergrid.sources.streams import NUM_PARTITION_KEYS, number_split_lines

# Gzip files are not splittable, so keep each file small.
LINES_PER_COMPRESSED_FILE = 100_000


def to_envelopes(readings: DataFrame) -> DataFrame:
    """Encode each reading as JSON ``Data`` with a ``PartitionKey`` from 1 to 100.

    The key is independent of the station, so a high-volume station does not create a hot shard. In
    batch mode the hash includes the row's position, so duplicate readings are distributed too.
    """
    salt_cols = [] if readings.isStreaming else [F.monotonically_increasing_id()]
    partition_key = (
        F.pmod(F.xxhash64("Data", *salt_cols), F.lit(NUM_PARTITION_KEYS)) + 1
    )
    payloads = readings.select(encode_payload().alias("Data"))
    return payloads.withColumn("PartitionKey", partition_key.cast("string"))


def write_envelope_log(
    readings: DataFrame, folder: str, compressed: bool = False
) -> None:
    """Append readings to a log directory, optionally ``compressed`` with gzip like rotated logs.

    Uncompressed files are about six times larger. The readers in this module support both formats.
    """
    options = (
        {"compression": "gzip", "maxRecordsPerFile": LINES_PER_COMPRESSED_FILE}
        if compressed
        else {}
    )
    to_envelopes(readings).write.mode("append").options(**options).json(folder)


def read_envelope_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the envelopes written by :func:`write_envelope_log`, failing on malformed lines."""
    return spark.read.schema(ENVELOPE_SCHEMA).json(folder, mode="FAILFAST")


def stream_log_files(
    spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the lines of completed log files. Use :func:`number_lines` to add line numbers."""
    return (
        spark.readStream.options(recursiveFileLookup="true", **options or {})
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line_text"),
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to a micro-batch from :func:`stream_log_files`."""
    file_window = Window.partitionBy("log_file").orderBy("split")
    numbered_df, _ = number_split_lines(lines, ["log_file", "split"], file_window)
    return numbered_df.select("log_file", "line_no", "line_text")
