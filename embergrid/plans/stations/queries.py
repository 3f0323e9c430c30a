"""Station-level data quality, coverage and time series queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import series, sketches, stations, vetting
from embergrid.operators.readings import prepare_station_readings
from embergrid.scaling.workspace import new_temp_path
from embergrid.sources.tables import load

REPORTING_PERIOD = (date(2024, 12, 14), date(2025, 1, 3))


def station_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and out-of-range measures, unparseable timestamps and duplicates per reported position."""
    return stations.quality_report(load(spark, data_dir, "readings"))


def station_coverage(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORTING_PERIOD
) -> DataFrame:
    """Measure each registered station's coverage over a period, including stations with no readings."""
    registered_stations = load(spark, data_dir, "stations")
    readings = load(spark, data_dir, "readings")
    return stations.coverage(registered_stations, readings, *period)


def producer_daily_health(
    spark: SparkSession, data_dir: str, period: tuple[date, date] | None = None
) -> DataFrame:
    """Report active stations and hours without any readings, per producer and day."""
    registered_stations = load(spark, data_dir, "stations")
    readings = load(spark, data_dir, "readings")
    return stations.producer_health(registered_stations, readings, period)


def match_positions_to_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported position to the nearest registered station within 1 km."""
    readings = load(spark, data_dir, "readings")
    registered_stations = load(spark, data_dir, "stations")
    return stations.match_positions(readings, registered_stations)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily temperature with that of stations within 15 km."""
    return stations.check_against_neighbours(load(spark, data_dir, "readings"))


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three hours in each station's readings."""
    return series.find_gaps(load(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors, which pass the range filter while repeating the same three values."""
    return series.find_stuck_runs(load(spark, data_dir, "readings"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single readings whose temperature deviates sharply from both the previous and the next reading."""
    return series.find_spikes(load(spark, data_dir, "readings"))


def resample_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's readings to hourly intervals, filling only short gaps."""
    return series.resample_hourly(load(spark, data_dir, "readings"))


def hours_at_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily time at high risk and its time-weighted FFWI."""
    return series.time_at_risk(load(spark, data_dir, "readings"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active stations per day and over the trailing seven days."""
    return sketches.estimate_active_stations(
        prepare_station_readings(load(spark, data_dir, "readings"))
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: positions that account for at least 2% of a day's readings."""
    return sketches.find_heavy_hitters(
        prepare_station_readings(load(spark, data_dir, "readings"))
    )


def publish_trusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every reading a verdict, publish the trusted ones, and report daily risk before and after vetting."""
    tables = vetting.publish_trusted(
        load(spark, data_dir, "readings"), new_temp_path(spark, "vetted-history")
    )
    return vetting.vetting_report(*tables)
