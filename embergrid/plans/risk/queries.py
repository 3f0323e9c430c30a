"""Regional, temporal and spatial fire risk queries."""

from pyspark.sql import DataFrame, SparkSession

from embergrid.operators import (
    attribution,
    index_checks,
    pooling,
    risk,
    risk_map,
    sketches,
)
from embergrid.operators.readings import prepare_risk_readings
from embergrid.scaling.workspace import new_temp_path
from embergrid.sources.partitioned import PartitionedTable
from embergrid.sources.tables import load


def _load_risk_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_risk_readings(load(spark, data_dir, "readings"))


def _load_cell_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_map.cell_risk(load(spark, data_dir, "readings"))


def top_risk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by mean FFWI for each day."""
    return risk.top_regions(_load_risk_readings(spark, data_dir))


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up risk at three spatial and three time granularities for the dashboard drill-down."""
    return risk.rollup_risk(_load_risk_readings(spark, data_dir))


def rolling_week_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's daily risk with the previous day and the trailing seven days."""
    return risk.rolling_weekly_risk(_load_risk_readings(spark, data_dir))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each region's weather and risk by hour of day."""
    return risk.hourly_profile(_load_risk_readings(spark, data_dir))


def high_risk_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive high-risk days per region."""
    return risk.find_risk_streaks(_load_risk_readings(spark, data_dir))


def daily_region_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max temperature, min humidity, max wind speed and the peak FFWI location per region and day."""
    return risk.daily_extremes(_load_risk_readings(spark, data_dir))


def approx_weekly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact histogram per region and day, and estimate weekly percentiles from the histograms alone."""
    output_path = new_temp_path(spark, "histograms")
    table = PartitionedTable(
        spark, output_path, sketches.HISTOGRAM_SCHEMA, ["event_date"]
    )
    table.replace_partitions(
        sketches.daily_histograms(_load_risk_readings(spark, data_dir))
    )
    return sketches.weekly_percentiles(table.read())


def all_sources_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily regional risk from the deduplicated union of history, stream, logs and deliveries."""
    sources = ("readings", "stream_records", "agent_log_lines", "delivery_batches")
    distinct_readings = pooling.union_distinct_readings(
        *(load(spark, data_dir, table) for table in sources)
    )
    return pooling.summarise_combined_daily_risk(distinct_readings)


def published_index_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the index in use with the standard moisture-based index, per region."""
    return index_checks.compare_with_standard(load(spark, data_dir, "readings"))


def range_filter_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings dropped by the 80-degree limit, per region and day."""
    return index_checks.find_filtered_heat_days(load(spark, data_dir, "readings"))


def clamped_score_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how scores of exactly 0 or 100 shift each region's mean."""
    return index_checks.measure_clamp_effect(load(spark, data_dir, "readings"))


def interpolate_empty_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate FFWI for cells without readings from neighbouring observed cells."""
    return risk_map.fill_empty_cells(_load_cell_risk(spark, data_dir))


def high_risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's adjacent high-risk cells into zones."""
    return risk_map.find_risk_zones(_load_cell_risk(spark, data_dir))


def track_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify fire-weather events by tracking zones across days as they move, split and merge."""
    return risk_map.find_risk_events(_load_cell_risk(spark, data_dir))


def steps_to_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path from each elevated-risk cell to a high-risk cell."""
    return risk_map.distance_to_high_risk(_load_cell_risk(spark, data_dir))


def explain_risk_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each region's day-over-day change in risk to the individual measures."""
    return attribution.explain_change(load(spark, data_dir, "readings"))
