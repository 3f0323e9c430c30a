"""Detect sensor faults and report their type, severity and start date."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators.periods import Period, is_within_periods, find_active_periods
from embergrid.operators.proximity import with_neighbour_medians
from embergrid.operators.readings import (
    MEASURES,
    STATION,
    has_valid_coordinates,
    with_event_time,
)
from embergrid.operators.series import find_stuck_runs
from embergrid.operators.stations import (
    MIN_NEIGHBOURS,
    NEIGHBOUR_RADIUS_M,
    listed_positions,
)
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise, materialise_with_metrics

# Values a working sensor can report. Wider than the valid range, which excludes real extreme heat.
_PLAUSIBLE_RANGES = {
    "temperature": (-80.0, 130.0),
    "humidity": (0.0, 100.0),
    "wind_speed": (0.0, 150.0),
}
# Minimum duration before a fault is reported.
_MIN_DAYS = 3
# An offset must reach these multiples of both the network's daily noise and the station's residual
# scatter. The second check is needed because terrain causes large but variable differences.
_NOISE_MULTIPLE = 4.0
_SCATTER_MULTIPLE = 5.0
# Factor converting median absolute deviation to standard deviation for normal noise, and the noise floor.
_MAD_TO_SIGMA = 1.4826
_MIN_NOISE = 0.1
_FROZEN_HOURS = 6
_MAX_INVALID_FRACTION = 0.2
_MAX_MISSED_FRACTION = 0.5


def diagnose_faults(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per detected fault, ordered by descending severity.

    ================  ====================================================  ===================
    ``fault``         Evidence                                              ``magnitude``
    ================  ====================================================  ===================
    miscalibrated     constant offset from the neighbours' median           offset
    drifting          offset that grows from day to day                     latest offset
    frozen            all three measures repeat unchanged                   hours frozen
    failing           missing or implausible values                         invalid fraction
    intermittent      far fewer reporting hours than is typical             missed fraction
    bad_clock         unparseable or implausible timestamps                 days of readings
    silent            stopped reporting while the network is active         days silent
    never_heard       listed, but has no readings                           days of history
    ================  ====================================================  ===================

    ``since`` is the fault's start date. ``severity`` is the magnitude as a multiple of the
    reporting threshold. ``station_id`` is null for an unlisted position. All readings with valid
    coordinates are included, even those on sparse days or with invalid timestamps.
    """
    station_hours = materialise(_aggregate_station_hours(readings))
    periods = find_active_periods(station_hours, F.lit(1))
    station_days = materialise(_aggregate_station_days(station_hours, periods))
    listed_stations = materialise(listed_positions(stations))
    fault_dfs = [
        _detect_offsets(station_days),
        _detect_frozen_sensors(readings),
        _detect_failing_sensors(station_days),
    ]
    if periods:
        fault_dfs += _detect_outages(
            station_days, listed_stations, (periods[0][0], periods[-1][1])
        )
    faults = reduce(DataFrame.unionByName, fault_dfs).filter(F.col("severity") >= 1)
    return (
        materialise(look_up(faults, listed_stations, STATION, "left"))
        .select(
            "station_id", *STATION, "fault", "measure", "since", "magnitude", "severity"
        )
        .orderBy(F.desc("severity"), *STATION, "fault", "measure")
    )


def _to_fault_rows(
    df: DataFrame,
    fault: Column,
    since: Column,
    magnitude: Column,
    threshold: Column | float,
) -> DataFrame:
    """Project station-level rows onto the fault report schema."""
    measure = (
        F.col("measure") if "measure" in df.columns else F.lit(None).cast("string")
    )
    return df.select(
        *STATION,
        fault.alias("fault"),
        measure.alias("measure"),
        since.alias("since"),
        magnitude.cast("double").alias("magnitude"),
        (F.abs(magnitude) / threshold).alias("severity"),
    )


def _aggregate_station_hours(readings: DataFrame) -> DataFrame:
    plausible_values = {
        name: F.when(F.col(name).between(*_PLAUSIBLE_RANGES[name]), F.col(name))
        for name in MEASURES
    }
    return (
        with_event_time(readings.filter(has_valid_coordinates()))
        .groupBy(*STATION, "event_date", clock.utc_hour("event_time").alias("hour"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(sum(plausible_values.values()).isNull()).alias("bad_rows"),
            *(F.avg(value).alias(name) for name, value in plausible_values.items()),
        )
    )


def _aggregate_station_days(
    station_hours: DataFrame, periods: list[Period]
) -> DataFrame:
    """Aggregate by station and day, grouping readings outside ``periods`` under a null date.

    A day with only night-time readings would be biased cold, so the diurnal cycle is subtracted
    first: each hour's deviation from the daily mean, across stations in the same one-degree grid cell.
    """
    day_keys = [*STATION, "event_date"]
    day_window = Window.partitionBy(*day_keys)
    station_hours = station_hours.withColumn(
        "event_date", F.when(is_within_periods(periods), F.col("event_date"))
    )
    station_hours = station_hours.withColumn("square", F.struct(*map(F.floor, STATION)))
    deviations = {
        f"{name}_swing": F.col(name) - F.avg(name).over(day_window) for name in MEASURES
    }
    cell_hour_keys = ["square", "event_date", "hour"]
    weight = F.col("weight")
    diurnal_cycles = (
        station_hours.withColumns(
            {**deviations, "weight": F.count("*").over(day_window)}
        )
        .groupBy(*cell_hour_keys)
        .agg(
            *(
                (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
                for name in deviations
            )
        )
    )
    return (
        look_up(station_hours, diurnal_cycles, cell_hour_keys)
        .groupBy(*day_keys)
        .agg(
            F.count("event_date").alias("hours"),
            *(F.sum(name).alias(name) for name in ("rows", "bad_rows")),
            *(
                F.avg(F.col(name) - F.col(f"{name}_swing")).alias(name)
                for name in MEASURES
            ),
        )
    )


def _remaining_days_window(*keys: str) -> WindowSpec:
    """Return a window spanning the current row's date through the station's last date."""
    return Window.partitionBy(*STATION, *keys).orderBy(F.desc("event_date"))


def _detect_offsets(station_days: DataFrame) -> DataFrame:
    """Score each measure's offset from the neighbours' median against network noise and residual scatter."""
    expected_columns = {name: f"expected_{name}" for name in MEASURES}
    errors, median_abs_errors = materialise_with_metrics(
        with_neighbour_medians(
            station_days.dropna(), "event_date", expected_columns, NEIGHBOUR_RADIUS_M
        )
        .filter(F.col("neighbours") >= MIN_NEIGHBOURS)
        .withColumns(
            {name: F.col(name) - F.col(expected_columns[name]) for name in MEASURES}
        ),
        **{name: F.percentile_approx(F.abs(name), 0.5) for name in MEASURES},
    )
    noise_levels = [
        max(_MAD_TO_SIGMA * (median_abs_errors[name] or 0), _MIN_NOISE)
        for name in MEASURES
    ]
    network_noise = F.map_from_arrays(F.lit(list(MEASURES)), F.lit(noise_levels))[
        F.col("measure")
    ]
    threshold = F.greatest(
        _NOISE_MULTIPLE * network_noise, _SCATTER_MULTIPLE * F.col("scatter")
    )
    fits = _fit_step_or_ramp(
        errors.unpivot([*STATION, "event_date"], list(MEASURES), "measure", "error")
    )
    return _to_fault_rows(
        fits, F.col("fault"), F.col("event_date"), F.col("latest"), threshold
    )


def _fit_step_or_ramp(errors: DataFrame) -> DataFrame:
    """Fit a step and a ramp at every candidate start date and keep the best least-squares fit.

    For a regressor ``x``, the coefficient is ``sum(error * x) / sum(x * x)``. Reverse cumulative
    sums compute it for all start dates at once. ``scatter`` is the root mean squared residual.
    """
    remaining_window = _remaining_days_window("measure")
    error, age = F.col("error"), F.col("age")

    def suffix_sum(term: Column) -> Column:
        return F.sum(term).over(remaining_window)

    def build_fit(
        fault: str, sum_xy: Column, sum_xx: Column, last_x: Column | int
    ) -> Column:
        return F.struct(
            (sum_xy * sum_xy / sum_xx).alias("explained"),
            F.lit(fault).alias("fault"),
            "event_date",
            (last_x * sum_xy / sum_xx).alias("latest"),
        )

    day_count = suffix_sum(F.lit(1))
    step = build_fit("miscalibrated", suffix_sum(error), day_count, 1)
    # A ramp starting at 1 on this row's date equals `ramp_end - age` on each later date.
    ramp_end = age + 1
    ramp_sum_xx = (
        ramp_end * ramp_end * day_count
        - 2 * ramp_end * suffix_sum(age)
        + suffix_sum(age * age)
    )
    ramp = build_fit(
        "drifting",
        ramp_end * suffix_sum(error) - suffix_sum(error * age),
        ramp_sum_xx,
        ramp_end,
    )
    residual_sum_squares = F.sum(error * error) - F.max("fit.explained")
    return (
        errors.withColumn(
            "age",
            F.datediff(F.max("event_date").over(remaining_window), "event_date").cast(
                "double"
            ),
        )
        .withColumn("fit", F.when(day_count >= _MIN_DAYS, F.greatest(step, ramp)))
        .groupBy(*STATION, "measure")
        .agg(
            F.max("fit").alias("best"),
            F.sqrt(F.abs(residual_sum_squares) / F.count("*")).alias("scatter"),
        )
        .select(*STATION, "measure", "best.*", "scatter")
    )


def _detect_frozen_sensors(readings: DataFrame) -> DataFrame:
    run_hours = clock.micros_between("first_time", "last_time") / (
        clock.HOUR * clock.MICROS_PER_SECOND
    )
    frozen_stations = (
        find_stuck_runs(readings.filter(has_valid_coordinates()))
        .groupBy(*STATION)
        .agg(F.min("first_time").alias("first_time"), F.sum(run_hours).alias("hours"))
    )
    return _to_fault_rows(
        frozen_stations,
        F.lit("frozen"),
        clock.utc_date("first_time"),
        F.col("hours"),
        _FROZEN_HOURS,
    )


def _detect_failing_sensors(station_days: DataFrame) -> DataFrame:
    """Find the start date that maximises each station's invalid readings above the allowed fraction.

    Undated readings are treated as the most recent, with every 24 counting as one day.
    """
    remaining_window = Window.partitionBy(*STATION).orderBy(
        F.desc_nulls_first("event_date")
    )
    rows = F.sum("rows").over(remaining_window)
    bad_rows = F.sum("bad_rows").over(remaining_window)
    duration_days = F.sum(
        F.when(F.isnull("event_date"), F.col("rows") / 24).otherwise(1)
    ).over(remaining_window)
    since = F.coalesce(
        "event_date",
        F.date_add(F.max("event_date").over(Window.partitionBy(*STATION)), 1),
    )
    candidate = F.struct(
        bad_rows - _MAX_INVALID_FRACTION * rows,
        since.alias("since"),
        (bad_rows / rows).alias("share"),
    )
    candidates = station_days.withColumn(
        "spell", F.when(duration_days >= _MIN_DAYS, candidate)
    )
    worst_periods = candidates.groupBy(*STATION).agg(F.max("spell").alias("worst"))
    return _to_fault_rows(
        worst_periods,
        F.lit("failing"),
        F.col("worst.since"),
        F.col("worst.share"),
        _MAX_INVALID_FRACTION,
    )


def _detect_outages(
    station_days: DataFrame, listed_stations: DataFrame, period: Period
) -> list[DataFrame]:
    """Detect stations that never reported, stopped or report intermittently, separating out clock faults."""
    first_day, last_day = map(F.lit, period)
    is_dated = F.isnotnull("event_date")
    has_min_history = F.col("days") >= _MIN_DAYS
    undated_rows = F.col("rows") - F.col("dated_rows")
    station_stats, network_medians = materialise_with_metrics(
        station_days.groupBy(*STATION).agg(
            F.max("event_date").alias("last_heard"),
            F.count("event_date").alias("days"),
            F.sum(F.when(is_dated, F.col("rows")).otherwise(0)).alias("dated_rows"),
            *(F.sum(name).alias(name) for name in ("rows", "hours")),
        ),
        hours=F.percentile_approx(
            F.when(has_min_history, F.try_divide("hours", "days")), 0.5
        ),
        undated_share=F.percentile_approx(
            F.when(has_min_history, undated_rows / F.col("rows")), 0.5
        ),
    )
    expected_hours = network_medians["hours"] or 24
    rows_per_day = (
        F.coalesce(F.try_divide("dated_rows", "hours"), F.lit(1)) * expected_hours
    )
    undated_days = (
        undated_rows - (network_medians["undated_share"] or 0) * F.col("rows")
    ) / rows_per_day
    station_stats = station_stats.join(
        listed_stations, list(STATION), "full"
    ).withColumn("undated_days", undated_days)
    has_valid_clock = F.coalesce("undated_days", F.lit(0)) < _MIN_DAYS

    outage_start = F.greatest(F.date_add("last_heard", 1), first_day)
    outage_days = F.datediff(last_day, outage_start) + 1
    clock_fault_start = F.when(
        2 * outage_days >= F.col("undated_days"), outage_start
    ).otherwise(first_day)
    is_offline = 2 * F.coalesce("undated_days", F.lit(0)) < outage_days
    offline_stations = station_stats.filter(
        (has_min_history | F.isnotnull("station_id")) & (has_valid_clock | is_offline)
    )
    outage_type = F.when(F.isnull("rows"), "never_heard").otherwise("silent")
    valid_clock_days = station_days.filter(is_dated).join(
        station_stats.filter(has_valid_clock), list(STATION), "left_semi"
    )
    return [
        _to_fault_rows(
            station_stats,
            F.lit("bad_clock"),
            clock_fault_start,
            F.greatest("undated_days", F.lit(0)),
            _MIN_DAYS,
        ),
        _to_fault_rows(
            offline_stations, outage_type, outage_start, outage_days, _MIN_DAYS
        ),
        _detect_intermittent_stations(valid_clock_days, expected_hours),
    ]


def _detect_intermittent_stations(
    station_days: DataFrame, expected_hours: float
) -> DataFrame:
    """Find the start date that maximises missed hours above the allowed fraction, up to a station's last day."""
    remaining_window = _remaining_days_window()
    duration_days = (
        F.datediff(F.max("event_date").over(remaining_window), "event_date") + 1
    )
    missed_fraction = F.greatest(
        1 - F.sum("hours").over(remaining_window) / (expected_hours * duration_days),
        F.lit(0),
    )
    candidate = F.struct(
        (missed_fraction - _MAX_MISSED_FRACTION) * duration_days,
        "event_date",
        missed_fraction.alias("share"),
    )
    candidates = station_days.withColumn(
        "spell", F.when(F.count("*").over(remaining_window) >= _MIN_DAYS, candidate)
    )
    worst_periods = candidates.groupBy(*STATION).agg(F.max("spell").alias("worst"))
    return _to_fault_rows(
        worst_periods,
        F.lit("intermittent"),
        F.col("worst.event_date"),
        F.col("worst.share"),
        _MAX_MISSED_FRACTION,
    )
