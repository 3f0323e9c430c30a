"""Infer the network's active periods from readings, tolerating clocks set to the wrong year."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators.readings import STATION, prepare_station_readings

Period = tuple[date, date]

_MAX_OUTAGE = timedelta(days=30)
# A day is active if its traffic reaches this fraction of the peak daily traffic within a week of it.
_ACTIVE_TRAFFIC_FRACTION = 0.25
# Runs of active days below this fraction of the busiest run's traffic are treated as clock errors.
_REAL_TRAFFIC_FRACTION = 0.25


def aggregate_reporting_hours(readings: DataFrame) -> DataFrame:
    """Return a bitmask of the ``hours`` with readings, per station and ``event_date``."""
    by_station_day = prepare_station_readings(readings).groupBy(*STATION, "event_date")
    return by_station_day.agg(clock.hour_of_day_bitmask("event_time").alias("hours"))


def find_active_periods(station_days: DataFrame, hour_count: Column) -> list[Period]:
    """Return each active period's first and last date, in order, given each station-day's ``hour_count``.

    Traffic is measured in station-hours, so a high-frequency sender with a wrong clock does not create
    a period. Outages of up to a month do not split a period. Collects one value per date to the driver.
    """
    dated = station_days.filter(F.year("event_date").between(1, 9999))
    traffic_by_date = dict(dated.groupBy("event_date").agg(F.sum(hour_count)).collect())
    traffic_by_ordinal = {
        day.toordinal(): traffic for day, traffic in traffic_by_date.items()
    }
    runs = []
    for day in sorted(traffic_by_date):
        local_peak = max(
            traffic_by_ordinal.get(day.toordinal() + offset, 0)
            for offset in range(-7, 8)
        )
        if traffic_by_date[day] >= _ACTIVE_TRAFFIC_FRACTION * local_peak:
            if not runs or day - runs[-1][-1] > _MAX_OUTAGE:
                runs.append([])
            runs[-1].append(day)
    run_totals = [sum(map(traffic_by_date.get, run)) for run in runs]
    min_traffic = _REAL_TRAFFIC_FRACTION * max(run_totals, default=0)
    return [
        (run[0], run[-1])
        for run, total in zip(runs, run_totals)
        if total >= min_traffic
    ]


def is_within_periods(periods: Sequence[Period]) -> Column:
    """Return whether ``event_date`` falls within any of the periods; false if it is null."""
    conditions = (F.col("event_date").between(*period) for period in periods)
    return reduce(or_, conditions, F.lit(False)).eqNullSafe(True)


def dates_in_periods(periods: Sequence[Period]) -> Column:
    """Return an array of every date in the periods."""
    return F.concat(
        F.array().cast("array<date>"),
        *(F.sequence(*map(F.lit, period)) for period in periods)
    )
