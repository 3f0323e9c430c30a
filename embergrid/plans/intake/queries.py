"""Ingestion and audit queries for the stream, the agent logs and the delivery service."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import audits, enrichment, maintenance, upkeep
from embergrid.operators.readings import MEASURES, STATION
from embergrid.scaling.workspace import new_temp_path, write_and_reload
from embergrid.sources.tables import load_stream, load
from embergrid.streaming import ingest


def archive_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every raw stream record and read the archive back through the catalog."""
    records = load_stream(spark, data_dir, "stream_records")
    return ingest.archive_records(records, new_temp_path(spark, "archive")).scan()


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream's valid readings and return the quarantined records with their rejection reasons."""
    records = load_stream(spark, data_dir, "stream_records")
    _, quarantine = ingest.split_rejects(records, new_temp_path(spark, "validated"))
    return quarantine.read().drop("arrival_date")


def ingest_agent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the producers' log lines and write each line's valid reading exactly once."""
    lines = load_stream(spark, data_dir, "agent_log_lines")
    readings, _ = ingest.ingest_logs(lines, new_temp_path(spark, "agent-logs"))
    return readings.read()


def enrich_delivery_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an FFWI-enriched reply for each delivery batch and return the exploded reply records."""
    replies = enrichment.enrich_batches(load(spark, data_dir, "delivery_batches"))
    return enrichment.explode_reply_records(write_and_reload(replies, "replies"))


def deliver_enriched_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated, enriched delivery records by date, storing failed records separately."""
    batches = load_stream(spark, data_dir, "delivery_batches")
    enriched, _ = ingest.deliver_enriched(batches, new_temp_path(spark, "delivered"))
    return enriched.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's valid, on-time readings, dropping duplicates caused by producer retries."""
    records = load_stream(spark, data_dir, "stream_records")
    return (
        ingest.drop_resends(records, new_temp_path(spark, "unique-readings"))
        .read()
        .drop("event_date")
    )


def merge_stream_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table, upsert the stream's readings, and return each row with its change type."""
    table = maintenance.start_history(
        load(spark, data_dir, "readings"), new_temp_path(spark, "history")
    )
    maintenance.merge_into_history(load(spark, data_dir, "stream_records"), table)
    return table.read().select("event_time", *STATION, *MEASURES, "change")


def reconcile_logs_with_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each log file that reached the stream once, multiple times or never."""
    lines = load(spark, data_dir, "agent_log_lines")
    return audits.reconcile_logs(lines, load(spark, data_dir, "stream_records"))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys: their JSON types, frequency and first occurrence."""
    return audits.profile_payload_keys(load(spark, data_dir, "stream_records"))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stream's ingestion lag by hour."""
    return audits.profile_arrival_lag(load(spark, data_dir, "stream_records"))


def partition_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stream's partition key skew and each key's peak minute."""
    return audits.profile_partition_key_load(load(spark, data_dir, "stream_records"))


def station_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's typical ingestion lag to detect sensor clocks that run fast."""
    return audits.estimate_clock_offsets(load(spark, data_dir, "stream_records"))


def resend_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay between a reading and its duplicates, to size consumers' deduplication windows."""
    return audits.profile_resend_delays(load(spark, data_dir, "stream_records"))


def delivery_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report enrichment failures of delivery records by hour and processing step."""
    return enrichment.build_failure_report(load(spark, data_dir, "delivery_batches"))


def redrive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined readings that were rejected only because of their payload format."""
    records = load_stream(spark, data_dir, "stream_records")
    readings, quarantine = ingest.split_rejects(
        records, new_temp_path(spark, "validated")
    )
    return upkeep.redrive(quarantine, readings)


def expire_raw_archive(
    spark: SparkSession, data_dir: str, retention_days: int = 2
) -> DataFrame:
    """Archive the stream, move expired records to cold storage, and report counts for both tables."""
    archive = ingest.archive_records(
        load_stream(spark, data_dir, "stream_records"), new_temp_path(spark, "archive")
    )
    cold_archive = ingest.archive_table(spark, new_temp_path(spark, "cold-archive"))
    upkeep.expire(archive, cold_archive, retention_days)
    return upkeep.retention_report(archive.scan(), cold_archive.read())
