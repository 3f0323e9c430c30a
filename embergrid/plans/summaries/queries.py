"""Building, storing and maintaining the regional summary."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.clock import DATE_PARTS
from embergrid.operators import maintenance, sketches, summary
from embergrid.operators.summary import BATCH_SUMMARY_SCHEMA, SUMMARY_COLUMNS
from embergrid.scaling.joins import null_safe_join
from embergrid.scaling.workspace import materialise, new_temp_path
from embergrid.sources.catalog import CatalogTable
from embergrid.sources.compaction import compact
from embergrid.sources.exports import export_result, select_day
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.tables import load_stream, load, stream_parquet
from embergrid.streaming.ingest import archive_records
from embergrid.streaming.intervals import count_batches, summarise_stream
from embergrid.streaming.runner import CommitLog


def daily_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write median conditions and mean FFWI per region and day to a date-partitioned table."""
    readings = load(spark, data_dir, "readings")
    return maintenance.backfill_summary(
        readings, new_temp_path(spark, "daily-summary")
    ).read()


def stream_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: summarise each 10-second batch of the stream and append the result to a table."""
    records = load_stream(spark, data_dir, "stream_records")
    table = summarise_stream(
        records, new_temp_path(spark, "batch-summary"), hold_back=0
    )
    return table.read().select("batch_start", *SUMMARY_COLUMNS)


def resume_region_summary(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 1, 5, tzinfo=timezone.utc),
) -> DataFrame:
    """Run the main job up to ``stop_at``, restart it on the remaining records, and report what each run wrote."""
    records = load(spark, data_dir, "stream_records")
    input_path = new_temp_path(spark, "inbox")
    output_path = new_temp_path(spark, "batch-summary")

    def append_and_run(new_records: DataFrame) -> PartitionedTable:
        new_records.write.mode("append").parquet(input_path)
        return summarise_stream(
            stream_parquet(spark, input_path, "stream_records"),
            output_path,
            hold_back=0,
        )

    append_and_run(records.filter(F.col("arrival_time") < stop_at))
    in_first_run = F.col("micro_batch") <= CommitLog(spark, output_path).last_number()
    return (
        append_and_run(records.filter(F.col("arrival_time") >= stop_at))
        .read()
        .groupBy(
            F.when(in_first_run, 1).otherwise(2).alias("run"),
            clock.date_from_parts().alias("event_date"),
        )
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.count("*").alias("summary_rows"),
        )
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input records, valid readings and output summary rows for each batch of the main job."""
    records = load_stream(spark, data_dir, "stream_records")
    return (
        count_batches(records, new_temp_path(spark, "batch-counts"), hold_back=0)
        .read()
        .drop("arrival_date")
    )


def rebuild_days_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stream, then rebuild exact daily summaries from the archived payloads."""
    archive = archive_records(
        load_stream(spark, data_dir, "stream_records"), new_temp_path(spark, "archive")
    )
    return maintenance.rebuild_days(
        archive.scan(), new_temp_path(spark, "daily-summary")
    ).read()


def upsert_late_summaries(
    spark: SparkSession,
    data_dir: str,
    history_end: datetime = datetime(2025, 1, 4, tzinfo=timezone.utc),
) -> DataFrame:
    """Write the historical daily summary, then update it with records that arrived at or after ``history_end``."""
    history = load(spark, data_dir, "readings")
    output_path = new_temp_path(spark, "daily-summary")
    maintenance.start_summaries(history, output_path)
    new_records = load(spark, data_dir, "stream_records").filter(
        F.col("arrival_time") >= history_end
    )
    return maintenance.update_summaries(new_records, output_path)


def recover_partitions(
    spark: SparkSession, data_dir: str, known_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Append later summary partitions without updating the catalog, then register them via partition recovery."""
    summary_df = summary.daily_summary(load(spark, data_dir, "readings"))
    summary_table = maintenance.summary_table(
        spark, new_temp_path(spark, "daily-summary")
    )
    summary_table.append(summary_df.filter(clock.date_from_parts() < known_before))
    catalog_table = CatalogTable.declare(summary_table)
    catalog_table.recover_partitions()
    summary_table.append(summary_df.filter(clock.date_from_parts() >= known_before))
    return catalog_table.recovery_report()


def export_one_day(
    spark: SparkSession,
    data_dir: str,
    year: str = "2025",
    month: str = "01",
    day: str = "02",
) -> DataFrame:
    """Write the daily summary, query one day's partition and export the result as CSV."""
    result = select_day(daily_region_summary(spark, data_dir), year, month, day)
    return export_result(result, new_temp_path(spark, "downloads"))


def compact_summary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the per-batch summary in eight-hour chunks, compact it, and report statistics per partition."""
    summary_df = summary.batch_summary(
        materialise(summary.batch_readings(load(spark, data_dir, "stream_records")))
    )
    table = PartitionedTable(
        spark, new_temp_path(spark, "batch-summary"), BATCH_SUMMARY_SCHEMA
    )
    for first_hour, last_hour in ((0, 7), (8, 15), (16, 23)):
        table.append(
            summary_df.filter(
                clock.utc_hour("batch_start").between(first_hour, last_hour)
            )
        )
    file_counts = compact(table)
    partition_stats = (
        table.read()
        .groupBy(*DATE_PARTS)
        .agg(
            F.count("*").alias("summary_rows"),
            F.count_distinct("batch_start").alias("batches"),
            F.max("AverageFFWI").alias("peak_ffwi"),
        )
    )
    return null_safe_join(partition_stats, file_counts, DATE_PARTS, "inner")


def preview_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the daily summary's schema and first 20 rows, latest date first, and return those rows."""
    summary_df = summary.daily_summary(load(spark, data_dir, "readings"))
    preview_df = materialise(summary.preview(summary_df))
    summary_df.printSchema()
    preview_df.show(truncate=False)
    return preview_df


def batch_rollup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far daily rollups of per-batch summaries deviate from the exact daily aggregates."""
    return summary.rollup_drift(load(spark, data_dir, "stream_records"))


def approx_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each region over the full history, using a sketch to approximate the medians."""
    return sketches.region_overview(load(spark, data_dir, "readings"))
