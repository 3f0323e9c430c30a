"""Sensitivity checks for the fire-weather index: its formula, clamping and the range filter."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions.fire_index import HIGH_READING_THRESHOLD, standard_index
from embergrid.operators.readings import (
    MEASURES,
    DEFAULT_BOUNDS,
    filter_valid,
    has_position,
    is_valid,
    with_event_time,
    with_ffwi,
)
from embergrid.operators.regions import aggregate_by_region


def compare_with_standard(readings: DataFrame) -> DataFrame:
    """Compare the network's index with the moisture-based standard: means and high counts per region."""
    scored = (
        with_ffwi(filter_valid(readings))
        .filter(has_position() & F.isnotnull("ffwi"))
        .withColumn("standard", standard_index(*map(F.col, MEASURES)))
    )
    ffwi_high = F.col("ffwi") >= HIGH_READING_THRESHOLD
    standard_high = F.col("standard") >= HIGH_READING_THRESHOLD
    return aggregate_by_region(
        scored,
        [],
        F.count("*").alias("reading_count"),
        F.avg("ffwi").alias("mean_ffwi"),
        F.avg("standard").alias("mean_standard"),
        F.count_if(ffwi_high & standard_high).alias("both_high"),
        F.count_if(ffwi_high & ~standard_high).alias("only_ffwi_high"),
        F.count_if(~ffwi_high & standard_high).alias("only_standard_high"),
    )


def find_filtered_heat_days(
    readings: DataFrame, max_temperature: float = 130.0
) -> DataFrame:
    """Find region-days where the range filter drops genuine high-temperature readings.

    Reports the mean index both excluding and including those readings.
    """
    widened_bounds = replace(
        DEFAULT_BOUNDS, temperature=(DEFAULT_BOUNDS.temperature[0], max_temperature)
    )
    in_default_bounds = is_valid()
    timestamped = with_event_time(filter_valid(readings, widened_bounds))
    return aggregate_by_region(
        with_ffwi(timestamped),
        ["event_date"],
        F.count_if(in_default_bounds).alias("valid_readings"),
        F.count_if(~in_default_bounds).alias("hot_readings"),
        F.avg(F.when(in_default_bounds, F.col("ffwi"))).alias("kept_ffwi"),
        F.avg("ffwi").alias("widened_ffwi"),
    ).filter(F.col("hot_readings") > 0)


def measure_clamp_effect(readings: DataFrame) -> DataFrame:
    """Count index values of 0 and 100 per region, and compute the mean with and without them."""
    score = F.col("ffwi")
    return aggregate_by_region(
        with_ffwi(filter_valid(readings)),
        [],
        F.count("*").alias("reading_count"),
        F.count_if(score == 0).alias("at_zero"),
        F.count_if(score == 100).alias("at_hundred"),
        F.count_if(score.isNull()).alias("unscored"),
        F.avg(score).alias("mean_ffwi"),
        F.avg(F.when((score > 0) & (score < 100), score)).alias("mean_inside"),
    )
