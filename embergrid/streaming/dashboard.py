"""Keep the dashboard's serving table in sync with new files in a summary table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from embergrid.functions import clock
from embergrid.operators.notifications import (
    STATUS_UNDATED,
    filter_valid_date_files,
    parse_file_notifications,
)
from embergrid.sources import files
from embergrid.sources.catalog import CatalogTable
from embergrid.sources.exports import export_result
from embergrid.sources.partitioned import PartitionedTable
from embergrid.streaming.intervals import RECORD_COLUMNS, summarise_stream, summary_job
from embergrid.streaming.runner import MicroBatch, cached, run_batches, start_batches

_UNDATED_SCHEMA = "notification_id bigint, pos int, bucket string, object_key string, status int, sent_date date"


class _RefreshHandler:
    def __init__(self, source: CatalogTable, output: str) -> None:
        self._source, self._output = source, output
        self.serving = replace(source.stored, path=f"{output}/serving")
        self.undated = PartitionedTable(
            self.serving.spark, f"{output}/undated", _UNDATED_SCHEMA, ["sent_date"]
        )

    def handle(self, batch: MicroBatch) -> None:
        with cached(
            parse_file_notifications(batch.rows).withColumn(
                "sent_date", clock.utc_date("sent_at")
            )
        ) as files_df:
            undated_df = files_df.filter(F.col("status") == STATUS_UNDATED).select(
                *self.undated.columns
            )
            self.undated.insert_missing(
                undated_df.distinct(), ["notification_id", "pos"]
            )
            partitions = self._source.stored.stored(
                self.serving.partitions_of(filter_valid_date_files(files_df))
            )
        if partitions:
            self._source.add_partitions(partitions)
            result_df = self._source.scan().filter(
                self.serving.partition_name().isin(partitions)
            )
            self.serving.replace_partitions(
                export_result(result_df, self._output, "parquet")
            )


def refresh_days(
    notifications: DataFrame,
    source: CatalogTable,
    output: str,
    every: str | None = None,
) -> tuple[PartitionedTable, PartitionedTable]:
    """Copy each daily partition referenced by a notification from ``source`` to ``output/serving``.

    Each micro-batch registers the affected partitions in the catalog, queries them once, exports the
    result to ``output/query-results``, and overwrites the serving partitions from that export. Any
    failure stops the job, and a restart replays the micro-batch. Object keys without a date are
    written to ``output/undated`` with status 400. Returns the serving and undated tables.
    """
    handler = _RefreshHandler(source, output)
    run_batches(notifications, handler.handle, output, every)
    return handler.serving, handler.undated


def stream_file_notifications(table: PartitionedTable) -> DataFrame:
    """Return a stream with one notification per new data file in the table's directory."""
    files.create_folder(table.spark, table.path)
    reader = table.spark.readStream.options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    return _as_notifications(
        reader.load(table.path, "binaryFile", files.LISTING_SCHEMA), table
    )


def _as_notifications(files_df: DataFrame, table: PartitionedTable) -> DataFrame:
    object_key = F.substring_index("path", "/", -len(table.partition_by) - 1)
    s3_entity = F.struct(
        F.struct(F.lit(table.path).alias("name")).alias("bucket"),
        F.struct(
            F.url_encode(object_key).alias("key"), F.col("length").alias("size")
        ).alias("object"),
    )
    return files_df.select(
        F.xxhash64(object_key).alias("notification_id"),
        F.col("modificationTime").alias("sent_at"),
        F.array(F.struct(s3_entity.alias("s3"))).alias("records"),
    )


def feed_dashboard(
    records: DataFrame, output: str, hold_back: int = 1
) -> PartitionedTable:
    """Summarise available records into ``output/summary``, then refresh partitions with new files.

    Each stage has its own checkpoint, so the pipeline can be stopped at any point and rerun.
    """
    summary_table = summarise_stream(records, f"{output}/summary", hold_back=hold_back)
    serving_table, _ = refresh_days(
        stream_file_notifications(summary_table),
        CatalogTable.declare(summary_table),
        output,
    )
    return serving_table


@dataclass(frozen=True)
class LiveDashboard:
    """The streaming query started by :func:`live_dashboard` and its serving table."""

    serving: PartitionedTable
    query: StreamingQuery

    def catch_up(self) -> None:
        """Block until all available records are reflected in the serving table."""
        # The first call may return after a poll that started before the files arrived.
        self.query.processAllAvailable()
        self.query.processAllAvailable()

    def wait(self) -> None:
        """Block until the query terminates, raising the exception if a stage fails."""
        self.query.awaitTermination()


@contextmanager
def live_dashboard(
    records: DataFrame, output: str, every: str
) -> Iterator[LiveDashboard]:
    """Run both stages of :func:`feed_dashboard` for the duration of a ``with`` block.

    Each trigger summarises its records, then lists and refreshes only the partitions with new files.
    The stages therefore stop and fail together, and a partition is never read while being overwritten.
    The source and output may start empty. No interval is held back, so a record is served even if no
    later record arrives.
    """
    job = summary_job(records.sparkSession, f"{output}/summary", hold_back=0)
    source = CatalogTable.declare(job.table)
    handler = _RefreshHandler(source, output)
    if not job.table.is_empty():
        # A previous run may have stopped between the summary and refresh stages.
        refresh_days(stream_file_notifications(job.table), source, output)

    def summarise_and_refresh(batch: MicroBatch) -> None:
        files_df = job.table.read_files(job.handle(batch)["partitions"])
        handler.handle(replace(batch, rows=_as_notifications(files_df, job.table)))

    query = start_batches(
        records.select(*RECORD_COLUMNS), summarise_and_refresh, job.table.path, every
    )
    try:
        yield LiveDashboard(handler.serving, query)
        if error := query.exception():
            raise error
    finally:
        query.stop()


def daily_overview(serving_df: DataFrame) -> DataFrame:
    """Aggregate the serving table's per-batch summaries into daily statistics."""
    return serving_df.groupBy(clock.date_from_parts().alias("event_date")).agg(
        F.count("*").alias("summary_rows"),
        F.count_distinct("region").alias("regions"),
        F.max("AverageFFWI").alias("peak_ffwi"),
        F.max("batch_start").alias("last_batch"),
    )
