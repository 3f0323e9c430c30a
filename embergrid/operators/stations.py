"""Station reports: data quality, coverage, position matching and consistency with neighbours."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators.periods import (
    Period,
    dates_in_periods,
    aggregate_reporting_hours,
    find_active_periods,
)
from embergrid.operators.proximity import join_nearest_station, with_neighbour_medians
from embergrid.operators.readings import (
    READING_COLUMNS,
    STATION,
    filter_valid,
    has_valid_coordinates,
    is_valid,
    lacks_measure,
    prepare_station_readings,
    with_event_time,
)
from embergrid.scaling.joins import look_up
from embergrid.scaling.quantiles import Quantile, exact_quantiles
from embergrid.scaling.workspace import materialise

NEIGHBOUR_RADIUS_M = 15_000.0
MIN_NEIGHBOURS = 3


def quality_report(readings: DataFrame) -> DataFrame:
    """Count valid, incomplete, out-of-range and duplicate rows and unparseable timestamps per position."""

    def count_matching(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)

    distinct_readings = readings.groupBy(*READING_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    return (
        with_event_time(distinct_readings)
        .groupBy(*STATION)
        .agg(
            F.sum("copies").alias("reading_count"),
            count_matching(is_valid(), "valid_readings"),
            count_matching(lacks_measure(), "missing_measure"),
            count_matching(~lacks_measure() & ~is_valid(), "out_of_range"),
            count_matching(F.isnull("event_time"), "unreadable_time"),
            F.sum(F.col("copies") - 1).alias("repeats"),
        )
    )


def coverage(
    stations: DataFrame, readings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the clock hours in which each listed station reported within the inclusive date range."""
    station_activity = (
        prepare_station_readings(readings)
        .filter(F.col("event_date").between(start_date, end_date))
        .groupBy(*STATION, "event_date")
        .agg(
            clock.count_distinct_hours_of_day("event_time").alias("hours"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
        .groupBy(*STATION)
        .agg(
            F.sum("hours").alias("hours"),
            F.min("first").alias("first_heard"),
            F.max("last").alias("last_heard"),
        )
    )
    reporting_hours = F.coalesce("hours", F.lit(0)).cast("int")
    return look_up(stations, station_activity, STATION, "left").select(
        "station_id",
        "producer_id",
        reporting_hours.alias("hours_heard"),
        (reporting_hours / (24 * ((end_date - start_date).days + 1))).alias("coverage"),
        "first_heard",
        "last_heard",
    )


def producer_health(
    stations: DataFrame, readings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Count reporting positions and outage hours per producer and day.

    ``dark_hours`` counts hours in which none of the producer's positions reported, which suggests an
    uplink failure rather than a sensor fault. ``period`` defaults to the network's active periods.
    """
    producer_positions = (
        stations.filter(has_valid_coordinates())
        .select("producer_id", *STATION)
        .distinct()
    )
    station_days = materialise(aggregate_reporting_hours(readings))
    periods = (
        [period] if period else find_active_periods(station_days, F.bit_count("hours"))
    )
    producer_activity = (
        look_up(station_days, producer_positions, STATION)
        .groupBy("producer_id", "event_date")
        .agg(
            F.count("*").alias("heard"),
            (24 - F.bit_count(F.bit_or("hours"))).alias("dark_hours"),
        )
    )
    return (
        producer_positions.groupBy("producer_id")
        .agg(F.count("*").alias("listed"))
        .withColumn("event_date", F.explode(dates_in_periods(periods)))
        .join(producer_activity, ["producer_id", "event_date"], "left")
        .fillna({"heard": 0, "dark_hours": 24})
    )


def match_positions(
    readings: DataFrame, stations: DataFrame, radius_m: float = 1000.0
) -> DataFrame:
    """Match each reported position to its nearest listed station, or null if none is within ``radius_m``."""
    positions = (
        readings.filter(has_valid_coordinates())
        .groupBy(*STATION)
        .agg(F.count("*").alias("reading_count"))
    )
    return join_nearest_station(positions, listed_positions(stations), radius_m)


def listed_positions(stations: DataFrame) -> DataFrame:
    """Deduplicate stations with valid coordinates by position, keeping the minimum ``station_id``."""
    return (
        stations.filter(has_valid_coordinates())
        .groupBy(*STATION)
        .agg(F.min("station_id").alias("station_id"))
    )


def check_against_neighbours(
    readings: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M, tolerance: float = 8.0
) -> DataFrame:
    """Compare each station's daily median temperature with the median of its neighbours' daily medians."""
    daily_medians = exact_quantiles(
        prepare_station_readings(
            filter_valid(readings).filter(has_valid_coordinates())
        ),
        [*STATION, "event_date"],
        [Quantile("own_temperature", "temperature")],
    )
    exceeds_tolerance = (
        F.abs(F.col("own_temperature") - F.col("neighbour_temperature")) > tolerance
    )
    compared = with_neighbour_medians(
        daily_medians,
        "event_date",
        {"own_temperature": "neighbour_temperature"},
        radius_m,
    )
    return compared.withColumn(
        "suspect", (F.col("neighbours") >= MIN_NEIGHBOURS) & exceeds_tolerance
    )
