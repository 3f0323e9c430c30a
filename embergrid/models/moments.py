"""Per-station and per-region models, solved in closed form from means and covariances.

Moments are partially aggregated before the shuffle, so high-volume stations do not cause skew.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators.readings import (
    MEASURES,
    READING_COLUMNS,
    STATION,
    filter_valid,
    has_position,
    prepare_station_readings,
)
from embergrid.operators.regions import CENTRE, with_region_name, with_centre
from embergrid.scaling.joins import look_up

# The 99.9th percentile of chi-squared with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27


def fit_temperature_cycles(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit a base temperature and a daily sinusoid to each station by least squares.

    Stations whose readings cover fewer than ``min_hours`` distinct hours of the day are excluded.
    """
    angle = clock.day_fraction("event_time") * math.tau
    covariances = {
        a + b: F.covar_pop(a, b) for a, b in ("ss", "sc", "cc", "st", "ct", "tt")
    }
    ss, sc, cc, st, ct, tt = map(F.col, covariances)
    determinant = ss * cc - sc * sc
    sin_coef = (st * cc - ct * sc) / determinant
    cos_coef = (ct * ss - st * sc) / determinant

    def zero_if_negligible(value: Column) -> Column:
        return F.when(value < 1e-4, 0.0).otherwise(value)

    return (
        prepare_station_readings(filter_valid(readings))
        .withColumns({"s": F.sin(angle), "c": F.cos(angle), "t": F.col("temperature")})
        .groupBy(*STATION)
        .agg(
            F.count("*").alias("reading_count"),
            clock.count_distinct_hours_of_day("event_time").alias("hours"),
            *(F.avg(name).alias(name) for name in "sct"),
            *(covariance.alias(name) for name, covariance in covariances.items()),
        )
        .filter(F.col("hours") >= min_hours)
        .select(
            *STATION,
            "reading_count",
            (F.col("t") - sin_coef * F.col("s") - cos_coef * F.col("c")).alias(
                "base_temperature"
            ),
            zero_if_negligible(F.hypot(sin_coef, cos_coef)).alias("amplitude"),
            zero_if_negligible(F.sqrt(F.abs(tt - sin_coef * st - cos_coef * ct))).alias(
                "rmse"
            ),
        )
    )


def find_outlier_readings(
    readings: DataFrame, threshold: float = OUTLIER_THRESHOLD, min_readings: int = 100
) -> DataFrame:
    """Return valid readings whose squared Mahalanobis distance from the region mean exceeds ``threshold``.

    Regions with too few readings, a constant measure or collinear measures are skipped.
    """
    region_readings = with_centre(filter_valid(readings).filter(has_position()))
    correlations = {
        f"{a}_{b}": F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        for a, b in combinations(MEASURES, 2)
    }
    th, tw, hw = map(F.col, correlations)
    determinant = 1 + 2 * th * tw * hw - th * th - tw * tw - hw * hw
    region_stats = (
        region_readings.groupBy(*CENTRE)
        .agg(
            F.count("*").alias("readings"),
            F.least(*(F.max(name) - F.min(name) for name in MEASURES)).alias(
                "least_range"
            ),
            *(F.avg(name).alias(f"mean_{name}") for name in MEASURES),
            *(F.stddev_pop(name).alias(f"sd_{name}") for name in MEASURES),
            *(correlation.alias(name) for name, correlation in correlations.items()),
        )
        .filter(
            (F.col("readings") >= min_readings)
            & (F.col("least_range") > 0)
            & (determinant >= 1e-6)
        )
    )
    z_t, z_h, z_w = (
        (F.col(name) - F.col(f"mean_{name}")) / F.col(f"sd_{name}") for name in MEASURES
    )
    squared_terms = (
        (1 - hw * hw) * z_t * z_t
        + (1 - tw * tw) * z_h * z_h
        + (1 - th * th) * z_w * z_w
    )
    cross_terms = (
        (tw * hw - th) * z_t * z_h
        + (th * hw - tw) * z_t * z_w
        + (th * tw - hw) * z_h * z_w
    )
    scored_df = look_up(region_readings, region_stats, CENTRE).withColumn(
        "score", (squared_terms + 2 * cross_terms) / determinant
    )
    return with_region_name(scored_df.filter(F.col("score") > threshold)).select(
        "region", *READING_COLUMNS, "score"
    )
