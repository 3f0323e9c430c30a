"""Fire risk by region over time.

The functions expect the output of :func:`~embergrid.operators.readings.prepare_risk_readings`. Each
aggregates first, with a map-side combine, so window functions only process one row per region and day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import clock, grid
from embergrid.functions.fire_index import HIGH_DAY_THRESHOLD, HIGH_READING_THRESHOLD
from embergrid.operators.readings import MEASURES, STATION, has_valid_coordinates
from embergrid.operators.regions import aggregate_by_region


def _quantise_score(score_col: str) -> Column:
    """Convert a score to integer millionths so floating-point noise does not affect ranking."""
    return F.floor(F.col(score_col) * 1e6 + 0.5)


def daily_risk(readings: DataFrame) -> DataFrame:
    """Compute the reading count and mean index per region and day."""
    return aggregate_by_region(
        readings,
        ["event_date"],
        F.count("*").alias("reading_count"),
        F.avg("ffwi").alias("mean_ffwi"),
    )


def top_regions(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` regions by mean index, breaking ties by region name."""
    rank_window = Window.partitionBy("event_date").orderBy(
        _quantise_score("mean_ffwi").desc(), "region"
    )
    return (
        daily_risk(readings)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("event_date", "place", "region", "reading_count", "mean_ffwi")
    )


def rollup_risk(readings: DataFrame) -> DataFrame:
    """Roll up risk by area (region, one-degree cell, overall) and period (day, month, all time).

    Periods are rolled up per station first. A station belongs to one area at each level, so counting
    those rows gives the distinct station count, and only pre-aggregated rows are exploded.
    """
    aggregates = [
        F.sum(name).alias(name)
        for name in ("reading_count", "high_readings", "ffwi_sum")
    ]
    aggregates.append(F.max("max_ffwi").alias("max_ffwi"))
    date_str = F.col("event_date").cast("string")
    periods = F.array(date_str, F.substring_index(date_str, "-", 2), F.lit("all"))
    degree_cell = F.concat_ws("_", *map(F.floor, STATION))
    areas = F.array(grid.region(*STATION), degree_cell, F.lit("all"))
    return (
        readings.filter(has_valid_coordinates())
        .groupBy(*STATION, "event_date")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_if(F.col("ffwi") >= HIGH_READING_THRESHOLD).alias("high_readings"),
            F.sum("ffwi").alias("ffwi_sum"),
            F.max("ffwi").alias("max_ffwi"),
        )
        .withColumn("period", F.explode(periods))
        .groupBy(*STATION, "period")
        .agg(*aggregates)
        .withColumn("area", F.explode(areas))
        .groupBy("area", "period")
        .agg(F.count("*").alias("station_count"), *aggregates)
        .withColumn("mean_ffwi", F.col("ffwi_sum") / F.col("reading_count"))
        .select(
            "area",
            "period",
            "reading_count",
            "station_count",
            "high_readings",
            "mean_ffwi",
            "max_ffwi",
        )
    )


def rolling_weekly_risk(readings: DataFrame) -> DataFrame:
    """Compute each region's daily, previous-day and trailing seven-day mean index."""
    region_window = Window.partitionBy("region").orderBy("day_number")
    week_window = region_window.rangeBetween(-6, 0)
    week_sum = F.sum(F.col("mean_ffwi") * F.col("reading_count")).over(week_window)
    return (
        daily_risk(readings)
        .withColumn("day_number", F.unix_date("event_date"))
        .select(
            "region",
            "event_date",
            "mean_ffwi",
            F.max("mean_ffwi")
            .over(region_window.rangeBetween(-1, -1))
            .alias("previous_ffwi"),
            (week_sum / F.sum("reading_count").over(week_window)).alias("week_ffwi"),
            F.count("*").over(week_window).cast("int").alias("week_days"),
        )
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute mean measures, mean index and the share of high readings per region and UTC hour of day."""
    return aggregate_by_region(
        readings,
        [clock.utc_hour("event_time").alias("hour_of_day")],
        F.count("*").alias("reading_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in (*MEASURES, "ffwi")),
        F.avg((F.col("ffwi") >= HIGH_READING_THRESHOLD).cast("double")).alias(
            "high_share"
        ),
    )


def find_risk_streaks(
    readings: DataFrame, threshold: float = HIGH_DAY_THRESHOLD, min_days: int = 3
) -> DataFrame:
    """Find streaks of at least ``min_days`` days on which a region's mean index reaches ``threshold``."""
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = F.unix_date("event_date") - F.row_number().over(
        Window.partitionBy("region").orderBy("event_date")
    )
    return (
        daily_risk(readings)
        .filter(F.col("mean_ffwi") >= threshold)
        .withColumn("spell", streak_id)
        .groupBy("region", "spell")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count("*").cast("int").alias("days"),
            F.max("mean_ffwi").alias("peak_ffwi"),
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Compute each region's daily extremes, with the time and position of its earliest peak index."""
    peak = F.min(F.struct(-_quantise_score("ffwi"), "event_time", *STATION))
    return aggregate_by_region(
        readings,
        ["event_date"],
        F.max("temperature").alias("max_temperature"),
        F.min("humidity").alias("min_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.max("ffwi").alias("peak_ffwi"),
        peak["event_time"].alias("peak_time"),
        peak["latitude"].alias("peak_latitude"),
        peak["longitude"].alias("peak_longitude"),
    )
