"""Streaming source connectors that read stream records, starting from the earliest available."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise_with_metrics
from embergrid.sources.tables import stream_parquet

FORMATS = ("parquet", "text", "kafka")
NUM_PARTITION_KEYS = 100

_MAX_TOPIC_PARTITIONS = 1 << 16
_TEXT_SPLIT_COLUMNS = ("arrival_time", "text_file", "split")


def record_stream(
    spark: SparkSession,
    source: str,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream records from a folder or topic. ``options`` are passed to Spark's reader.

    - ``parquet``: files with the ``stream_records`` schema.
    - ``text``: files with one payload per line; the arrival time is the file's modification time.
      Spark cannot number the rows of a stream, so jobs call :func:`number_records` on each micro-batch.
    - ``kafka``: a single topic. Spark's Kafka connector must be on the classpath.
    """
    if source_format == "parquet":
        return stream_parquet(spark, source, "stream_records", options)
    if source_format == "text":
        lines = spark.readStream.options(**options or {}).text(source)
        return lines.select(
            F.col("_metadata.file_modification_time").alias("arrival_time"),
            F.col("_metadata.file_path").alias("text_file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("payload"),
        )
    if source_format == "kafka":
        reader = spark.readStream.format("kafka").options(
            subscribe=source, startingOffsets="earliest"
        )
        return from_kafka(reader.options(**options or {}).load())
    raise ValueError(
        f"unknown source format {source_format!r}; choose from {', '.join(FORMATS)}"
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``stream_records`` schema."""
    return messages.select(
        (F.col("offset") * _MAX_TOPIC_PARTITIONS + F.col("partition")).alias(
            "sequence_no"
        ),
        F.col("timestamp").alias("arrival_time"),
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("partition_key"),
        F.col("value").cast("string").alias("payload"),
    )


def is_unnumbered_text(records: DataFrame) -> bool:
    """Return True if the records come from text files and have no sequence numbers yet."""
    return "text_file" in records.columns


def number_records(lines: DataFrame, last_sequence_no: int) -> tuple[DataFrame, int]:
    """Convert a micro-batch of text lines to stream records and return them with the last sequence number.

    Numbering continues after ``last_sequence_no``, ordered by arrival time, file name and line.
    Extra columns are preserved.
    """
    numbered, line_count = number_split_lines(
        lines, _TEXT_SPLIT_COLUMNS, Window.orderBy(*_TEXT_SPLIT_COLUMNS)
    )
    sequence_no = F.col("line_no") + last_sequence_no
    partition_key = (F.pmod(sequence_no, F.lit(NUM_PARTITION_KEYS)) + 1).cast("string")
    data_cols = lines.drop(*_TEXT_SPLIT_COLUMNS).columns
    columns = (
        sequence_no.alias("sequence_no"),
        "arrival_time",
        partition_key.alias("partition_key"),
        *data_cols,
    )
    return numbered.select(*columns), last_sequence_no + line_count


def number_split_lines(
    lines: DataFrame, split_cols: Sequence[str], split_window: WindowSpec
) -> tuple[DataFrame, int]:
    """Add ``line_no`` to lines read directly from files, ordering file splits by ``split_window``.

    Large files are read in splits. Lines are numbered within each split, and only per-split
    statistics are shuffled to compute each split's offset. Also returns the total line count.
    """
    indexed = lines.withColumn("counter", F.monotonically_increasing_id())
    counter_bounds = F.min("counter").alias("first"), F.max("counter").alias("last")
    split_stats, metrics = materialise_with_metrics(
        indexed.groupBy(*split_cols).agg(F.count("*").alias("lines"), *counter_bounds),
        lines=F.sum("lines"),
    )
    # A hash is a cheaper join key than a path. The counter range filter resolves hash collisions.
    split_hash = F.xxhash64(*split_cols).alias("split_hash")
    offset = (F.sum("lines").over(split_window) - F.col("last")).alias("shift")
    split_offsets = split_stats.select(split_hash, "first", "last", offset)
    numbered = (
        look_up(
            indexed.select("*", split_hash),
            split_offsets,
            ["split_hash"],
            never_null=True,
        )
        .filter(F.col("counter").between(F.col("first"), F.col("last")))
        .select(*lines.columns, (F.col("counter") + F.col("shift")).alias("line_no"))
    )
    return numbered, metrics["lines"] or 0
