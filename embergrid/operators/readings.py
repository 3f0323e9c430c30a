"""Parse, validate and enrich raw records. None of these transformations shuffle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock, grid
from embergrid.functions.binding import expand_struct, reusable
from embergrid.functions.fire_index import ffwi
from embergrid.functions.payloads import decode_envelope, decode_payload, skim_payload

# Readings carry no sensor id, so a station is identified by its exact coordinates.
STATION = ("latitude", "longitude")
MEASURES = ("temperature", "humidity", "wind_speed")
READING_COLUMNS = ("timestamp_text", *STATION, *MEASURES)

# Maximum seconds by which an on-time reading's event time may lag or lead its arrival time.
MAX_DELAY = 2 * clock.HOUR
MAX_CLOCK_LEAD = 5 * clock.MINUTE


@dataclass(frozen=True)
class MeasureBounds:
    """The inclusive valid range of each measure."""

    temperature: tuple[float, float] = (-80.0, 80.0)
    humidity: tuple[float, float] = (0.0, 100.0)
    wind_speed: tuple[float, float] = (0.0, 50.0)


DEFAULT_BOUNDS = MeasureBounds()


@reusable
def is_valid(bounds: MeasureBounds = DEFAULT_BOUNDS) -> Column:
    """Return whether all three measures are within ``bounds``; never true for null or NaN."""
    return (
        F.col("temperature").between(*bounds.temperature)
        & F.col("humidity").between(*bounds.humidity)
        & F.col("wind_speed").between(*bounds.wind_speed)
    )


@reusable
def lacks_measure() -> Column:
    """Return whether any of the three measures is null."""
    return F.isnull("temperature") | F.isnull("humidity") | F.isnull("wind_speed")


@reusable
def has_position() -> Column:
    """Return whether both coordinates are non-null, so the reading has a station and a region."""
    return F.isnotnull("latitude") & F.isnotnull("longitude")


@reusable
def has_index() -> Column:
    """Return whether the index is defined for a valid reading, without computing it."""
    dryness = 100 - F.col("humidity")
    return (dryness == 0) | (dryness + F.col("temperature") != 0)


def has_valid_coordinates() -> Column:
    """Return whether latitude and longitude are within their valid ranges."""
    return grid.on_globe(*STATION)


def arrival_lag() -> Column:
    """Return the lag from a record's event time to its arrival time, in microseconds."""
    return clock.micros_between("event_time", "arrival_time")


@reusable
def is_timely() -> Column:
    """Return whether a record's arrival lag is within tolerance; false if its event time is null."""
    in_tolerance = arrival_lag().between(
        -MAX_CLOCK_LEAD * clock.MICROS_PER_SECOND, MAX_DELAY * clock.MICROS_PER_SECOND
    )
    return F.coalesce(in_tolerance, F.lit(False))


@reusable
def reject_reason(bounds: MeasureBounds = DEFAULT_BOUNDS) -> Column:
    """Return the reason a parsed record fails validation, or null if it is valid."""
    return (
        F.when(F.col("malformed"), "malformed")
        .when(lacks_measure(), "missing_measure")
        .when(~is_valid(bounds), "out_of_range")
    )


def with_decoded_payload(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the fields of :func:`~embergrid.functions.payloads.decode_payload` as columns."""
    return (
        records.withColumn("_skimmed", skim_payload(payload_col))
        .withColumn("_decoded", decode_payload(payload_col, "_skimmed"))
        .select(*records.columns, expand_struct(F.col("_decoded")))
    )


def parse_readings(records: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``malformed`` and the six reading columns, which are all null for a malformed payload.

    A payload is malformed unless it is exactly one JSON object whose coordinates and measures are
    numbers, null or absent.
    """
    well_formed = F.col("mistyped").eqNullSafe(False)
    return with_decoded_payload(records, payload_col).select(
        *records.columns,
        (~well_formed).alias("malformed"),
        *(F.when(well_formed, F.col(name)).alias(name) for name in READING_COLUMNS),
    )


def unwrap_envelopes(lines: DataFrame) -> DataFrame:
    """Add each log line's ``payload`` and ``partition_key``. The payload is null for an invalid line."""
    return lines.select("*", expand_struct(decode_envelope("line_text")))


def filter_valid(
    readings: DataFrame, bounds: MeasureBounds = DEFAULT_BOUNDS
) -> DataFrame:
    """Keep the readings whose three measures are all within ``bounds``."""
    return readings.filter(is_valid(bounds))


def with_ffwi(readings: DataFrame, clamped_as_null: bool = False) -> DataFrame:
    """Add the fire-weather index. ``clamped_as_null`` treats scores of 0 and 100 as missing."""
    score = ffwi()
    if clamped_as_null:
        score = F.when(~score.isin(0.0, 100.0), score)
    return readings.withColumn("ffwi", score)


def with_region(readings: DataFrame) -> DataFrame:
    """Add the name of each reading's 0.1-degree region."""
    return readings.withColumn("region", grid.region(*STATION))


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` and its UTC ``event_date``, both null if the timestamp cannot be parsed."""
    event_time = clock.event_time("timestamp_text").alias("event_time")
    timestamped = readings.select("*", expand_struct(F.struct(event_time)))
    return timestamped.withColumn("event_date", clock.utc_date("event_time"))


def with_date_parts(df: DataFrame) -> DataFrame:
    """Replace ``event_date`` with the partition columns ``year``, ``month`` and ``day``."""
    return df.withColumns(clock.date_parts("event_date")).drop("event_date")


def prepare_valid_readings(
    readings: DataFrame,
    bounds: MeasureBounds = DEFAULT_BOUNDS,
    clamped_as_null: bool = False,
) -> DataFrame:
    """Keep valid readings and add the index, event time and date, any of which may be null."""
    return with_ffwi(with_event_time(filter_valid(readings, bounds)), clamped_as_null)


def prepare_station_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that have a position and an event time, without validating measures."""
    return with_event_time(readings.filter(has_position())).filter(
        F.isnotnull("event_time")
    )


def prepare_risk_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings that have a position, an event time and an index."""
    return with_ffwi(
        prepare_station_readings(filter_valid(readings).filter(has_index()))
    )


def prepare_on_time_readings(records: DataFrame) -> DataFrame:
    """Parse stream records into valid, on-time readings that have a position, adding their index."""
    return prepare_valid_readings(
        parse_readings(records).filter(has_position())
    ).filter(is_timely())
