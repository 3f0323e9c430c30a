"""Queries that decode file notifications and use them to refresh the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import notifications
from embergrid.operators.maintenance import backfill_summary
from embergrid.scaling.workspace import new_temp_path
from embergrid.sources.catalog import CatalogTable
from embergrid.sources.tables import load_stream, load
from embergrid.streaming import dashboard


def decode_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bucket, decoded key and date partition of each file in the notifications."""
    return notifications.decode(load(spark, data_dir, "file_notifications"))


def partition_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise landed files per date partition to identify partitions that need compaction."""
    return notifications.build_file_inventory(
        load(spark, data_dir, "file_notifications")
    )


def refresh_notified_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the serving table from the daily summary for each notified day and return its rows."""
    summary_table = backfill_summary(
        load(spark, data_dir, "readings"), new_temp_path(spark, "daily-summary")
    )
    serving_table, _ = dashboard.refresh_days(
        load_stream(spark, data_dir, "file_notifications"),
        CatalogTable.declare(summary_table),
        new_temp_path(spark, "dashboard"),
    )
    return serving_table.read()


def stream_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the stream to the serving table and return a daily overview."""
    records = load_stream(spark, data_dir, "stream_records")
    serving_table = dashboard.feed_dashboard(
        records, new_temp_path(spark, "dashboard"), hold_back=0
    )
    return dashboard.daily_overview(serving_table.read())


def notification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify days with readings but no notification, and days with a notification but no readings."""
    file_notifications = load(spark, data_dir, "file_notifications")
    return notifications.check_refresh_coverage(
        file_notifications, load(spark, data_dir, "readings")
    )
