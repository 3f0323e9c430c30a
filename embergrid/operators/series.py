"""Per-station time series analysis: gaps, stuck values, spikes, resampling and risk exposure.

These functions take raw readings and never sort a station's full history in a single task. When calling
several on the same readings, pass a ``slicing`` from :func:`plan_station_slicing` to avoid repeated counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.clock import DAY, HOUR, MICROS_PER_SECOND
from embergrid.functions.fire_index import HIGH_READING_THRESHOLD
from embergrid.operators.readings import (
    MEASURES,
    STATION,
    filter_valid,
    prepare_risk_readings,
    prepare_station_readings,
    with_event_time,
)
from embergrid.scaling.joins import look_up, materialise_and_check_size
from embergrid.scaling.sequences import (
    Slicing,
    max_per_timestamp,
    spans,
    with_adjacent_rows,
)

_HOUR_MICROS = HOUR * MICROS_PER_SECOND
_FINGERPRINT_BITS = 40


def plan_station_slicing(readings: DataFrame) -> Slicing:
    """Plan time slices for each station's readings, including invalid ones."""
    return Slicing.of(
        with_event_time(readings.select("timestamp_text", *STATION)),
        STATION,
        "event_time",
    )


def station_series(readings: DataFrame, slicing: Slicing | None = None) -> DataFrame:
    """Deduplicate valid readings by station and event time.

    Keeps the maximum ``measures`` struct and labels each row with its ``_slice``.
    """
    valid_readings = prepare_station_readings(filter_valid(readings)).withColumn(
        "measures", F.struct(*MEASURES)
    )
    return max_per_timestamp(valid_readings, STATION, "event_time", "measures", slicing)


def find_gaps(readings: DataFrame, threshold_seconds: int = 3 * HOUR) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between a station's consecutive readings, valid or not."""
    window = Window.partitionBy(*STATION).orderBy("first_time")
    gap_micros = clock.micros_between("gap_start", "gap_end")
    return (
        spans(
            prepare_station_readings(readings), STATION, "event_time", threshold_seconds
        )
        .select(
            *STATION,
            F.col("last_time").alias("gap_start"),
            F.lead("first_time").over(window).alias("gap_end"),
        )
        .filter(gap_micros > threshold_seconds * MICROS_PER_SECOND)
        .withColumn("gap_hours", gap_micros / _HOUR_MICROS)
    )


def _merge_runs(segments: DataFrame, partition_col: str, origin: str) -> DataFrame:
    """Merge consecutive segments with equal measures within each station and ``partition_col``.

    Segments with the same ``origin`` value are already known to be separate runs. ``at_edge`` flags
    the first and last run of each partition.
    """
    window = Window.partitionBy(*STATION, partition_col).orderBy("last_time")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segment = F.struct("measures", F.col(origin).alias("origin"))

    def is_run_boundary(side: str) -> Column:
        is_same_run = (F.col(f"{side}.measures") == F.col("measures")) & (
            F.col(f"{side}.origin") != F.col(origin)
        )
        return F.isnull(side) | ~is_same_run

    run_start = F.struct(
        "first_time", (F.col("counted") - F.col("reading_count")).alias("counted")
    )
    return (
        segments.withColumns(
            {
                "previous": F.lag(segment).over(window),
                "next": F.lead(segment).over(window),
                "counted": F.sum("reading_count").over(running_window),
            }
        )
        .withColumn(
            "start",
            F.last(F.when(is_run_boundary("previous"), run_start), True).over(
                running_window
            ),
        )
        .filter(is_run_boundary("next"))
        .select(
            *STATION,
            partition_col,
            "measures",
            "start.first_time",
            "last_time",
            (F.col("counted") - F.col("start.counted")).alias("reading_count"),
            ((F.col("start.counted") == 0) | F.isnull("next")).alias("at_edge"),
        )
    )


def _filter_repeating_stations(readings: DataFrame, min_count: int) -> DataFrame:
    """Prefilter readings to stations that report the same valid measures at least ``min_count`` times.

    The result may include other stations. Only a short fingerprint of each reading is shuffled, and
    hash collisions can only cause false positives. If the repeated fingerprints are too many to
    broadcast, the filter is skipped because it would cost more than it saves.
    """
    fingerprint = F.shiftrightunsigned(
        F.xxhash64(*STATION, *MEASURES), 64 - _FINGERPRINT_BITS
    )
    fingerprints = filter_valid(readings).select(
        *STATION, fingerprint.alias("fingerprint")
    )
    counts = fingerprints.groupBy("fingerprint").count()
    repeated, can_broadcast = materialise_and_check_size(
        counts.filter(F.col("count") >= min_count).select("fingerprint")
    )
    if not can_broadcast:
        return readings
    candidates = (
        fingerprints.join(F.broadcast(repeated), "fingerprint", "left_semi")
        .select(*STATION)
        .distinct()
    )
    return look_up(readings, candidates, STATION)


def find_stuck_runs(
    readings: DataFrame, min_length: int = 6, slicing: Slicing | None = None
) -> DataFrame:
    """Find runs of at least ``min_length`` consecutive readings with the same three measures.

    A count-based prefilter drops stations that never repeat their measures often enough. Runs are
    then detected within each time slice. Only runs at a slice boundary can continue into another
    slice, so only those are merged per station.
    """
    meets_min_length = F.col("reading_count") >= min_length
    singleton_runs = station_series(
        _filter_repeating_stations(readings, min_length), slicing
    ).select(
        *STATION,
        "measures",
        F.col("_slice").alias("slice"),
        F.col("event_time").alias("first_time"),
        F.col("event_time").alias("last_time"),
        F.lit(1).alias("reading_count"),
    )
    slice_runs = (
        _merge_runs(singleton_runs, "slice", origin="last_time")
        .filter(F.col("at_edge") | meets_min_length)
        .withColumn("inner_slice", F.when(~F.col("at_edge"), F.col("slice")))
    )
    return (
        _merge_runs(slice_runs, "inner_slice", origin="slice")
        .filter(meets_min_length)
        .select(*STATION, "first_time", "last_time", "reading_count", "measures.*")
    )


def find_spikes(
    readings: DataFrame,
    threshold: float = 12.0,
    max_gap_seconds: int = 2 * HOUR,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Find readings more than ``threshold`` degrees above both adjacent readings, or below both.

    Both adjacent readings must be within ``max_gap_seconds`` of the spike.
    """
    valid_readings = prepare_station_readings(filter_valid(readings))
    series = max_per_timestamp(
        valid_readings, STATION, "event_time", "temperature", slicing
    )
    deltas = [
        F.col("temperature") - F.col(f"{side}.temperature")
        for side in ("previous", "next")
    ]
    is_spike = (
        (
            clock.micros_between("previous.event_time", "event_time")
            <= max_gap_seconds * MICROS_PER_SECOND
        )
        & (
            clock.micros_between("event_time", "next.event_time")
            <= max_gap_seconds * MICROS_PER_SECOND
        )
        & ((F.least(*deltas) > threshold) | (F.greatest(*deltas) < -threshold))
    )
    spikes = with_adjacent_rows(
        series, STATION, ["event_time"], ["event_time", "temperature"], where=is_spike
    )
    return spikes.select(
        *STATION,
        "event_time",
        "temperature",
        F.col("previous.temperature").alias("previous_temperature"),
        F.col("next.temperature").alias("next_temperature"),
    )


def resample_hourly(readings: DataFrame, max_gap_seconds: int = 3 * HOUR) -> DataFrame:
    """Resample measures to whole hours, interpolating linearly across gaps of up to ``max_gap_seconds``.

    Only the first and last reading of each clock hour are needed, so an aggregation selects those first.
    """
    micros = F.unix_micros("event_time")
    reading = F.struct(micros.alias("micros"), *MEASURES)
    hourly_endpoints = (
        prepare_station_readings(filter_valid(readings))
        .groupBy(*STATION, clock.slot("event_time", HOUR).alias("hour"))
        .agg(
            F.max(F.struct(-micros, reading.alias("reading")))["reading"].alias(
                "after"
            ),
            F.max(reading).alias("last"),
        )
    )
    window = Window.partitionBy(*STATION).orderBy("hour")
    before, after = F.col("before"), F.col("after")
    gap_micros = after["micros"] - before["micros"]
    can_interpolate = gap_micros <= max_gap_seconds * MICROS_PER_SECOND
    first_hour = F.when(can_interpolate, F.col("hour_before") + 1).otherwise(
        F.col("hour")
    )
    grid_micros = F.col("grid_hour") * _HOUR_MICROS
    is_observed = grid_micros == after["micros"]

    def interpolate_measure(name: str) -> Column:
        interpolated = before[name] + (after[name] - before[name]) * (
            (grid_micros - before["micros"]) / gap_micros
        )
        return F.when(is_observed, after[name]).otherwise(interpolated).alias(name)

    return (
        hourly_endpoints.withColumns(
            {
                "before": F.lag("last").over(window),
                "hour_before": F.lag("hour").over(window),
            }
        )
        .withColumn("grid_hour", F.explode(F.sequence(first_hour, "hour")))
        .filter(is_observed | can_interpolate)
        .select(
            *STATION,
            F.timestamp_micros(grid_micros).alias("grid_time"),
            *map(interpolate_measure, MEASURES),
        )
    )


def time_at_risk(
    readings: DataFrame, threshold: float = HIGH_READING_THRESHOLD
) -> DataFrame:
    """Compute hours covered, hours at or above ``threshold`` and time-weighted FFWI per station and day.

    Each score is carried forward until the station's next reading, for at most one hour.
    """
    scores = max_per_timestamp(
        prepare_risk_readings(readings), STATION, "event_time", "ffwi"
    )
    duration = F.least(
        clock.micros_between("event_time", "next.event_time"), F.lit(_HOUR_MICROS)
    )
    until_midnight = DAY * MICROS_PER_SECOND - F.pmod(
        F.unix_micros("event_time"), F.lit(DAY * MICROS_PER_SECOND)
    )
    durations_by_day = F.array(
        F.least(duration, until_midnight), duration - until_midnight
    )
    micros = F.col("micros")
    return (
        with_adjacent_rows(scores, STATION, ["event_time"], ["event_time"])
        .select("*", F.posexplode(durations_by_day).alias("days_on", "micros"))
        .filter(micros > 0)
        .groupBy(
            *STATION,
            F.date_add(clock.utc_date("event_time"), "days_on").alias("event_date"),
        )
        .agg(
            (F.sum(micros) / _HOUR_MICROS).alias("covered_hours"),
            (
                F.sum(F.when(F.col("ffwi") >= threshold, micros).otherwise(0))
                / _HOUR_MICROS
            ).alias("high_hours"),
            (F.sum(F.col("ffwi") * micros) / F.sum(micros)).alias("weighted_ffwi"),
        )
    )
