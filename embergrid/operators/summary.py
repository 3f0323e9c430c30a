"""Regional summaries: median conditions and mean fire-weather index per region and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.clock import DATE_PARTS
from embergrid.operators.readings import (
    MEASURES,
    DEFAULT_BOUNDS,
    STATION,
    MeasureBounds,
    is_valid,
    parse_readings,
    prepare_valid_readings,
    with_date_parts,
    with_event_time,
)
from embergrid.operators.regions import CENTRE, with_region_name, with_centre
from embergrid.scaling.joins import null_safe_join
from embergrid.scaling.quantiles import Quantile, exact_quantiles
from embergrid.scaling.workspace import materialise

BATCH_SECONDS = 10

MEDIANS = (
    Quantile("MedianWindSpeed", "wind_speed"),
    Quantile("MedianTemperature", "temperature"),
    Quantile("MedianHumidity", "humidity"),
)
METRIC_COLUMNS = (*(median.name for median in MEDIANS), "AverageFFWI")
SUMMARY_KEY = ("region", *DATE_PARTS)
SUMMARY_COLUMNS = (*SUMMARY_KEY, *METRIC_COLUMNS)
SUMMARY_SCHEMA = "region string, year int, month int, day int, " + ", ".join(
    f"{metric} double" for metric in METRIC_COLUMNS
)
BATCH_SUMMARY_SCHEMA = f"batch_start timestamp, {SUMMARY_SCHEMA}"


def region_summary(
    readings: DataFrame, keys: Sequence[str] = (), aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Summarise prepared valid readings by region, event date and any additional grouping ``keys``.

    Each median is exact: the value at rank ``ceil(n/2)``. The mean ignores null scores. Readings
    with a null region or date form their own groups. The result also includes ``reading_count``
    and any additional ``aggregates``.
    """
    summary = exact_quantiles(
        with_centre(readings),
        [*CENTRE, "event_date", *keys],
        MEDIANS,
        F.avg("ffwi").alias("AverageFFWI"),
        F.count("*").alias("reading_count"),
        *aggregates,
    )
    return with_date_parts(with_region_name(summary))


def daily_summary(
    readings: DataFrame,
    bounds: MeasureBounds = DEFAULT_BOUNDS,
    clamped_as_null: bool = False,
) -> DataFrame:
    """Summarise raw readings into one row per region and day."""
    return region_summary(
        prepare_valid_readings(readings, bounds, clamped_as_null)
    ).select(*SUMMARY_COLUMNS)


def with_batch_start(records: DataFrame) -> DataFrame:
    """Add ``batch_start``, the start of the 10-second batch interval in which each record arrived."""
    return records.withColumn(
        "batch_start", clock.slot_start("arrival_time", BATCH_SECONDS)
    )


def batch_readings(records: DataFrame) -> DataFrame:
    """Parse stream records into valid readings with the columns needed for the per-batch summary."""
    readings = prepare_valid_readings(parse_readings(with_batch_start(records)))
    return readings.select("batch_start", "event_date", *STATION, *MEASURES, "ffwi")


def batch_summary(readings: DataFrame) -> DataFrame:
    """Summarise the output of :func:`batch_readings` into one row per batch, region and event date."""
    summary = region_summary(readings, ["batch_start"])
    return summary.select("batch_start", *SUMMARY_COLUMNS, "reading_count")


def batch_tallies(records: DataFrame) -> DataFrame:
    """Count records and valid readings per batch, region and date. The counts are additive."""
    readings = with_centre(with_event_time(parse_readings(with_batch_start(records))))
    return readings.groupBy("batch_start", *CENTRE, "event_date").agg(
        F.count("*").alias("records_in"), F.count_if(is_valid()).alias("valid_readings")
    )


def batch_totals(partial_counts: DataFrame) -> DataFrame:
    """Total the input records, valid readings and resulting summary rows per batch."""
    sums = [F.sum(name).alias(name) for name in ("records_in", "valid_readings")]
    return (
        partial_counts.groupBy("batch_start", *CENTRE, "event_date")
        .agg(*sums)
        .groupBy("batch_start")
        .agg(*sums, F.count_if(F.col("valid_readings") > 0).alias("summary_rows"))
    )


def rollup_drift(records: DataFrame) -> DataFrame:
    """Compare daily metrics rolled up from per-batch aggregates with exact metrics over all readings."""
    readings = materialise(
        with_centre(batch_readings(records)).select(
            "batch_start", "event_date", *CENTRE, "temperature", "ffwi"
        )
    )
    day_keys = [*CENTRE, "event_date"]

    def aggregate_metrics(
        df: DataFrame, keys: Sequence[str], prefix: str, *extra_aggregates: Column
    ) -> DataFrame:
        median = Quantile(f"{prefix}temperature", "temperature")
        return exact_quantiles(
            df, keys, [median], F.avg("ffwi").alias(f"{prefix}ffwi"), *extra_aggregates
        )

    per_batch = aggregate_metrics(readings, [*day_keys, "batch_start"], "")
    rollup = aggregate_metrics(
        per_batch, day_keys, "rolled_", F.count("*").alias("batches")
    )
    return with_region_name(
        null_safe_join(
            rollup, aggregate_metrics(readings, day_keys, "true_"), day_keys, "inner"
        )
    ).select(
        "region",
        "event_date",
        "batches",
        "rolled_ffwi",
        "true_ffwi",
        "rolled_temperature",
        "true_temperature",
    )


def preview(summary: DataFrame, rows: int = 20) -> DataFrame:
    """Return the first ``rows`` of a summary, latest date first, with row numbers and the total row count."""
    sort_key = F.struct(
        F.isnull("year"),
        *(-F.col(part) for part in DATE_PARTS),
        F.isnull("region"),
        "region",
    )
    sortable_rows = summary.select(
        F.struct(sort_key.alias("order"), *SUMMARY_COLUMNS).alias("row")
    )
    return (
        sortable_rows.orderBy("row")
        .limit(rows)
        .select(F.posexplode(F.sort_array(F.collect_list("row"))).alias("pos", "row"))
        .select(
            (F.col("pos") + 1).alias("row_no"),
            *(f"row.{name}" for name in SUMMARY_COLUMNS),
        )
        .withColumn("total_rows", F.lit(summary.count()).cast("long"))
    )
