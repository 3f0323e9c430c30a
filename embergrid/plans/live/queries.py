"""Condition monitoring and alerting on the record stream."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators.summary import SUMMARY_COLUMNS
from embergrid.scaling.workspace import new_temp_path
from embergrid.sources.tables import load_stream, load
from embergrid.streaming import alerts, conditions

_INTERNAL_COLUMNS = ("ffwi_sum", "ffwi_count", "micro_batch", "event_date")


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stream(spark, data_dir, "stream_records")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one up-to-date summary row per region and day instead of one per batch."""
    output_path = new_temp_path(spark, "live-days")
    daily_table = conditions.keep_daily_summary(
        _read_record_stream(spark, data_dir), output_path
    )
    return daily_table.read().select(*SUMMARY_COLUMNS, "reading_count")


def stream_hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time readings into extremes and mean FFWI per region and hour."""
    output_path = new_temp_path(spark, "live-hours")
    hourly_table, _ = conditions.keep_hourly_conditions(
        _read_record_stream(spark, data_dir), output_path
    )
    return hourly_table.read().drop(*_INTERNAL_COLUMNS)


def stream_sliding_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fire risk per region over a three-hour window that slides every 30 minutes."""
    output_path = new_temp_path(spark, "sliding-risk")
    return (
        conditions.keep_sliding_risk(_read_record_stream(spark, data_dir), output_path)
        .read()
        .drop(*_INTERNAL_COLUMNS)
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and FFWI for each station."""
    output_path = new_temp_path(spark, "latest")
    return conditions.keep_latest_conditions(
        _read_record_stream(spark, data_dir), output_path
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a station's FFWI reaches 50, and clear it only once FFWI drops below 40."""
    output_path = new_temp_path(spark, "alerts")
    return (
        alerts.raise_alerts(_read_record_stream(spark, data_dir), output_path)
        .read()
        .drop("arrival_time", "arrival_date")
    )


def stream_high_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each region's high-risk episodes, with their start, end and peak."""
    return alerts.track_episodes(
        _read_record_stream(spark, data_dir), new_temp_path(spark, "episodes")
    )


def stream_confirmed_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each high-risk reading is confirmed by another station in its region within an hour."""
    return alerts.confirm_risk(
        _read_record_stream(spark, data_dir), new_temp_path(spark, "confirmations")
    )


def stream_above_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed readings whose FFWI exceeds their region's historical 95th percentile."""
    history = load(spark, data_dir, "readings")
    output_path = new_temp_path(spark, "above-baseline")
    flagged = alerts.flag_above_baseline(
        _read_record_stream(spark, data_dir), history, output_path
    )
    return flagged.read().drop("arrival_date")


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station outage longer than three hours and when reporting resumed."""
    return alerts.report_silences(
        _read_record_stream(spark, data_dir), new_temp_path(spark, "silences")
    )
