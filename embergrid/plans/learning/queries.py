"""Forecasts, estimates and diagnostics from models trained on historical readings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from embergrid.models import calibration, climates, faults, forecast, humidity, moments
from embergrid.scaling.workspace import new_temp_path
from embergrid.sources.tables import load


def forecast_next_day_risk(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 12, 30)
) -> DataFrame:
    """Forecast each region's mean FFWI one day ahead for the held-out days."""
    readings = load(spark, data_dir, "readings")
    output_path = new_temp_path(spark, "forecast")
    return forecast.forecast_next_day(readings, test_from, output_path).predictions


def next_day_outlook(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Forecast each region's mean FFWI for the day after the history ends."""
    return forecast.outlook(
        load(spark, data_dir, "readings"), new_temp_path(spark, "outlook"), day
    ).predictions


def predict_high_risk_hour(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 12, 30)
) -> DataFrame:
    """Predict the probability that a region reaches an FFWI of 50 three hours ahead."""
    readings = load(spark, data_dir, "readings")
    output_path = new_temp_path(spark, "early-warning")
    return forecast.warn_of_high_risk(readings, test_from, output_path).predictions


def impute_missing_humidity(
    spark: SparkSession, data_dir: str, check_from: date = date(2025, 1, 2)
) -> DataFrame:
    """Impute missing humidity, and also predict it for later readings to validate the model."""
    readings = load(spark, data_dir, "readings")
    output_path = new_temp_path(spark, "humidity")
    return humidity.impute_humidity(readings, check_from, output_path).predictions


def cluster_region_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into four climate types."""
    return climates.cluster_climates(load(spark, data_dir, "readings"))


def fit_station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset from its differences to stations within 15 km."""
    return calibration.solve_offsets(
        calibration.station_links(load(spark, data_dir, "readings"))
    )


def fit_daily_temperature_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's baseline temperature and daily amplitude, and report the goodness of fit."""
    return moments.fit_temperature_cycles(load(spark, data_dir, "readings"))


def unusual_weather_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid readings that are multivariate outliers for their region."""
    return moments.find_outlier_readings(load(spark, data_dir, "readings"))


def diagnose_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify drifting, miscalibrated and failing sensors, with fault onset and maintenance priority."""
    return faults.diagnose_faults(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )
