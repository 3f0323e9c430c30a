"""Streaming ingestion jobs that write each record exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators.enrichment import FAILED, score_delivered_records
from embergrid.operators.readings import (
    MEASURES,
    READING_COLUMNS,
    STATION,
    parse_readings,
    reject_reason,
    prepare_on_time_readings,
    unwrap_envelopes,
    with_event_time,
)
from embergrid.scaling.workspace import materialise
from embergrid.sources.catalog import CatalogTable
from embergrid.sources.envelope_log import number_lines, to_envelopes
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.tables import SCHEMAS
from embergrid.streaming.runner import (
    MicroBatch,
    cached,
    await_termination,
    run_batches,
    start,
)
from embergrid.streaming.seen_ids import SeenIds

_DATED_READING_SCHEMA = f"{SCHEMAS['readings']}, event_date date"


def archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the raw record archive at ``path``, partitioned by the readings' event date."""
    schema = f"{SCHEMAS['stream_records']}, year int, month int, day int"
    return PartitionedTable(spark, path, schema, rebalance=False, shrinks=True)


def validated_tables(
    spark: SparkSession, path: str
) -> tuple[PartitionedTable, PartitionedTable]:
    """Return the valid readings table and the quarantine table under ``path``.

    ``pos`` is a reading's position within its record, and is set only for readings recovered from quarantine.
    """
    readings_schema = f"sequence_no bigint, pos int, {_DATED_READING_SCHEMA}"
    quarantine_schema = (
        "sequence_no bigint, reason string, payload string, arrival_date date"
    )
    return (
        PartitionedTable(
            spark, f"{path}/readings", readings_schema, ["event_date"], rebalance=False
        ),
        PartitionedTable(
            spark,
            f"{path}/quarantine",
            quarantine_schema,
            ["arrival_date"],
            shrinks=True,
        ),
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Parse and validate records, adding the columns for the archive, readings and quarantine tables."""
    return with_event_time(parse_readings(records)).withColumns(
        {
            **clock.date_parts("event_date"),
            "pos": F.lit(None).cast("int"),
            "reason": reject_reason(),
            "arrival_date": clock.utc_date("arrival_time"),
        }
    )


def _archive_and_register_partitions(
    batch: MicroBatch, validated_df: DataFrame, archive: CatalogTable
) -> None:
    batch.append_once(archive.stored, validated_df, ["sequence_no"])
    archive.add_partitions(archive.stored.partitions_of(validated_df))


def _write_valid_and_quarantined(
    batch: MicroBatch,
    validated_df: DataFrame,
    readings: PartitionedTable,
    quarantine: PartitionedTable,
) -> None:
    batch.append_once(
        readings, validated_df.filter(F.isnull("reason")), ["sequence_no"]
    )
    batch.append_once(
        quarantine, validated_df.filter(F.isnotnull("reason")), ["sequence_no"]
    )


def archive_records(
    records: DataFrame,
    output: str,
    every: str | None = None,
    table_name: str | None = None,
) -> CatalogTable:
    """Archive every raw record, partitioned by its reading's event date where available.

    Full partition recovery runs once per run. A long-running job then registers only the
    partitions written by each micro-batch.
    """
    archive = CatalogTable.declare(
        archive_table(records.sparkSession, output), table_name
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.append_once(
            archive.stored, _validate_records(batch.rows), ["sequence_no"]
        )

    def write_and_register_batch(batch: MicroBatch) -> None:
        with cached(
            _validate_records(batch.rows).select(*archive.stored.columns)
        ) as batch_df:
            _archive_and_register_partitions(batch, batch_df, archive)

    if every:
        archive.recover_partitions()
        run_batches(records, write_and_register_batch, output, every)
    else:
        run_batches(records, write_batch, output, every)
        archive.recover_partitions()
    return archive


def split_rejects(
    records: DataFrame, output: str, every: str | None = None
) -> tuple[PartitionedTable, PartitionedTable]:
    """Write valid readings to ``output/readings`` and rejected records to ``output/quarantine``."""
    readings, quarantine = validated_tables(records.sparkSession, output)
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload")).alias("payload")

    def write_batch(batch: MicroBatch) -> None:
        validated_df = _validate_records(batch.rows).select(
            *readings.columns, "reason", "arrival_date", rejected_payload
        )
        with cached(validated_df) as batch_df:
            _write_valid_and_quarantined(batch, batch_df, readings, quarantine)

    run_batches(records, write_batch, output, every)
    return readings, quarantine


def take_in(
    records: DataFrame, output: str, every: str | None = None
) -> tuple[CatalogTable, PartitionedTable, PartitionedTable]:
    """Archive each record and route it to the readings or quarantine table in a single pass.

    All three tables are stored under ``output`` and share ``sequence_no`` as the record key.
    """
    archive = CatalogTable.declare(
        archive_table(records.sparkSession, f"{output}/archive")
    )
    readings, quarantine = validated_tables(records.sparkSession, output)

    def validate_batch(rows: DataFrame) -> DataFrame:
        return _validate_records(rows).drop("malformed", "event_time")

    def write_batch(batch: MicroBatch) -> None:
        _archive_and_register_partitions(batch, batch.rows, archive)
        _write_valid_and_quarantined(batch, batch.rows, readings, quarantine)

    archive.recover_partitions()
    run_batches(records, write_batch, output, every, validate_batch)
    return archive, readings, quarantine


def record_outcomes(
    archive: CatalogTable, readings: PartitionedTable, quarantine: PartitionedTable
) -> DataFrame:
    """Return each record archived by :func:`take_in` with its outcome: ``valid`` or the reject reason."""
    valid_df = (
        readings.read()
        .select("sequence_no", F.lit("valid").alias("outcome"))
        .distinct()
    )
    outcomes_df = valid_df.union(quarantine.read().select("sequence_no", "reason"))
    record_id = F.col("sequence_no").cast("string").alias("record_id")
    joined_df = archive.scan().join(outcomes_df, "sequence_no", "left")
    return joined_df.select(record_id, "payload", *clock.DATE_PARTS, "outcome")


def ingest_logs(
    lines: DataFrame, output: str, every: str | None = None
) -> tuple[PartitionedTable, PartitionedTable]:
    """Write valid readings from logs to ``output/readings`` and rejected lines to ``output/quarantine``.

    ``lines`` come from ``agent_log_lines`` or ``stream_log_files``. Redelivered lines are deduplicated
    against the target table, however late they arrive, so no streaming state is needed.
    """
    spark = lines.sparkSession
    key_columns = ["log_file", "line_no"]
    key_schema = "log_file string, line_no bigint"
    readings = PartitionedTable(
        spark,
        f"{output}/readings",
        f"{key_schema}, partition_key string, {_DATED_READING_SCHEMA}",
        ["event_date"],
    )
    quarantine = PartitionedTable(
        spark,
        f"{output}/quarantine",
        f"{key_schema}, line_text string, reason string",
        ["reason"],
    )
    reason = F.when(F.isnull("payload"), "bad_envelope").otherwise(reject_reason())
    is_rejected = F.isnotnull("reason")
    has_line_numbers = "line_no" in lines.columns

    def write_batch(batch: MicroBatch) -> None:
        numbered_df = batch.rows if has_line_numbers else number_lines(batch.rows)
        validated_df = (
            with_event_time(parse_readings(unwrap_envelopes(numbered_df)))
            .withColumn("reason", reason)
            .select(
                *readings.columns,
                "reason",
                F.when(is_rejected, F.col("line_text")).alias("line_text"),
            )
        )
        # Lines numbered here are already unique, so only pre-numbered lines need the deduplication shuffle.
        with cached(
            validated_df.distinct() if has_line_numbers else validated_df
        ) as batch_df:
            readings.insert_missing(batch_df.filter(~is_rejected), key_columns)
            quarantine.insert_missing(batch_df.filter(is_rejected), key_columns)

    run_batches(lines, write_batch, output, every)
    return readings, quarantine


def line_outcomes(
    readings: PartitionedTable, quarantine: PartitionedTable
) -> DataFrame:
    """Count the output of :func:`ingest_logs`: stored lines by date and quarantined lines by reason."""
    stored_df = readings.read().select(F.lit("stored").alias("outcome"), "event_date")
    outcomes_df = stored_df.union(quarantine.read().select("reason", F.lit(None)))
    return outcomes_df.groupBy("outcome", "event_date").agg(F.count("*").alias("lines"))


def drop_resends(
    records: DataFrame, output: str, every: str | None = None
) -> PartitionedTable:
    """Deduplicate and append valid, on-time readings, ignoring sequence number, record key and formatting.

    Duplicates within a micro-batch are dropped map-side before the shuffle, so a producer stuck in a
    retry loop cannot cause skew. Duplicates of earlier readings are detected against the target table.
    """
    key_columns = ["event_time", *STATION, *MEASURES]
    schema = f"event_time timestamp, {', '.join(f'{name} double' for name in key_columns[1:])}, event_date date"
    table = PartitionedTable(records.sparkSession, output, schema, ["event_date"])

    def write_batch(batch: MicroBatch) -> None:
        table.insert_missing(batch.rows.distinct(), key_columns)

    run_batches(
        prepare_on_time_readings(records).select(*table.columns),
        write_batch,
        output,
        every,
    )
    return table


def deliver_enriched(
    batches: DataFrame, output: str, every: str | None = None
) -> tuple[PartitionedTable, PartitionedTable]:
    """Write the first success per record ID to ``output/enriched`` and failures to ``output/errors``."""
    spark = batches.sparkSession
    enriched = PartitionedTable(
        spark,
        f"{output}/enriched",
        f"recordId string, {SCHEMAS['readings']}, ffwi double, event_date date",
        ["event_date"],
    )
    errors = PartitionedTable(
        spark,
        f"{output}/errors",
        "invocation_id bigint, pos int, recordId string, data string, reason string, invoked_date date",
        ["invoked_date"],
    )
    # A retry can arrive at any time, with different data that belongs to another date partition.
    seen_ids = SeenIds(spark, output, "recordId")
    order_columns = ["invoked_at", "invocation_id", "pos"]
    is_failed = F.isnotnull("reason")
    scored_df = (
        score_delivered_records(batches)
        .withColumn(
            "reason",
            F.when(F.isnull("ffwi"), FAILED).when(F.isnull("recordId"), "MissingId"),
        )
        .select(
            *order_columns,
            "recordId",
            *READING_COLUMNS,
            "ffwi",
            "reason",
            F.when(is_failed, F.col("data")).alias("data"),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            first_success = F.min(
                F.struct(*order_columns, *READING_COLUMNS, "ffwi")
            ).alias("first")
            deduplicated_df = materialise(
                batch_df.filter(~is_failed).groupBy("recordId").agg(first_success)
            )
            unseen_df = deduplicated_df.join(
                seen_ids.among(deduplicated_df, batch.number), "recordId", "left_anti"
            )
            new_df = materialise(unseen_df.select("recordId", "first.*"))
            batch.append_once(enriched, with_event_time(new_df), ["recordId"])
            seen_ids.add(new_df, batch.number)
            failed_df = batch_df.filter(is_failed).withColumn(
                "invoked_date", clock.utc_date("invoked_at")
            )
            batch.append_once(errors, failed_df, ["invocation_id", "pos"])

    run_batches(scored_df, write_batch, output, every)
    return enriched, errors


def peek(
    records: DataFrame, output: str, every: str | None = None, rows: int = 20
) -> None:
    """Print each micro-batch's row count and first records. ``output`` holds only the checkpoint."""

    def show_batch(batch: MicroBatch) -> None:
        print(f"micro-batch {batch.number}: {batch.rows.count()} records")
        batch.rows.show(rows, truncate=200)

    run_batches(records, show_batch, output, every)


def publish_stream(
    readings_df: DataFrame, output: str, every: str | None = None
) -> None:
    """Publish a stream of typed readings as JSON log files of keyed envelopes."""
    writer = to_envelopes(readings_df).writeStream.format("json").option("path", output)
    await_termination(start(writer, output, every))
