"""Attribute changes in fire risk to the three measures using Shapley values."""

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.fire_index import ffwi
from embergrid.operators.readings import (
    MEASURES,
    STATION,
    filter_valid,
    prepare_station_readings,
)
from embergrid.operators.regions import aggregate_by_region

_EFFECT_COLUMNS = ("temperature_effect", "humidity_effect", "wind_effect")
# A coalition has one flag per measure: 1 uses the current value, 0 the previous day's.
_COALITIONS = list(product((0, 1), repeat=len(MEASURES)))
# Fraction of the six permutations in which a measure follows a given coalition of size 0, 1 or 2.
_SHAPLEY_WEIGHTS = (1 / 3, 1 / 6, 1 / 3)
_ZERO_TOLERANCE = 1e-6


def explain_change(readings: DataFrame) -> DataFrame:
    """Compute the mean 24-hour FFWI change and each measure's contribution, per region and day.

    Each station's latest reading in an hour is paired with that of the same hour a day earlier. A
    measure's effect is its marginal contribution averaged over all permutations of the measures,
    so the effects sum to the total change. A pair is skipped if any coalition has a null FFWI.
    """
    # Wind speed does not affect whether a coalition's FFWI is null.
    is_scorable = reduce(
        and_,
        (
            F.isnotnull(_coalition_ffwi(coalition))
            for coalition in _COALITIONS
            if not coalition[-1]
        ),
    )
    return aggregate_by_region(
        _with_previous_day(_get_latest_hourly_readings(readings)).filter(is_scorable),
        [
            clock.utc_date(F.timestamp_seconds(F.col("hour") * clock.HOUR)).alias(
                "event_date"
            )
        ],
        F.count("*").alias("pairs"),
        _mean_with_zero_tolerance(
            _coalition_ffwi(_COALITIONS[-1]) - _coalition_ffwi(_COALITIONS[0])
        ).alias("ffwi_change"),
        *(
            _mean_with_zero_tolerance(_shapley_value(index)).alias(name)
            for index, name in enumerate(_EFFECT_COLUMNS)
        ),
    )


def _get_latest_hourly_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid measures per station and ``hour``, breaking ties by the greatest values."""
    offset_micros = F.pmod(
        F.unix_micros("event_time"), F.lit(clock.HOUR * clock.MICROS_PER_SECOND)
    )
    return (
        prepare_station_readings(filter_valid(readings))
        .groupBy(*STATION, clock.slot("event_time", clock.HOUR).alias("hour"))
        .agg(F.max(F.struct(offset_micros, *MEASURES)).alias("last"))
        .select(*STATION, "hour", *(f"last.{name}" for name in MEASURES))
    )


def _with_previous_day(station_hours: DataFrame) -> DataFrame:
    """Add ``earlier_`` columns from the same station 24 hours earlier, dropping unmatched rows.

    Partitioning by station sends all its rows (at most 24 per day) to one task. They compress well
    together, and each day's pairs are partially aggregated before the next shuffle.
    """
    # A window normalises floating-point keys, so repartitioning by coordinates would add a second shuffle.
    station_hash = F.hash(*STATION)
    same_hour_window = Window.partitionBy(
        station_hash, *STATION, F.pmod("hour", F.lit(24))
    ).orderBy("hour")
    return (
        station_hours.repartition(station_hash)
        .withColumns(
            {
                f"earlier_{name}": F.lag(name).over(same_hour_window)
                for name in ("hour", *MEASURES)
            }
        )
        .filter(F.col("earlier_hour") == F.col("hour") - 24)
    )


def _coalition_ffwi(coalition: tuple[int, ...]) -> Column:
    return ffwi(
        *(
            name if use_current else f"earlier_{name}"
            for use_current, name in zip(coalition, MEASURES)
        )
    )


def _shapley_value(measure_index: int) -> Column:
    def marginal_contribution(coalition: tuple[int, ...]) -> Column:
        extended_coalition = (
            *coalition[:measure_index],
            1,
            *coalition[measure_index + 1 :],
        )
        return _coalition_ffwi(extended_coalition) - _coalition_ffwi(coalition)

    return sum(
        _SHAPLEY_WEIGHTS[sum(c)] * marginal_contribution(c)
        for c in _COALITIONS
        if not c[measure_index]
    )


def _mean_with_zero_tolerance(value: Column) -> Column:
    return F.when(F.abs(F.avg(value)) < _ZERO_TOLERANCE, 0.0).otherwise(F.avg(value))
