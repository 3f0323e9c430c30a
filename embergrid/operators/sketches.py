"""Bounded-size sketches and histograms for approximate metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.operators.readings import STATION, filter_valid, with_ffwi
from embergrid.operators.regions import aggregate_by_region
from embergrid.operators.summary import MEDIANS
from embergrid.scaling.quantiles import SKETCH_ACCURACY
from embergrid.scaling.workspace import materialise

HISTOGRAM_SCHEMA = "region string, histogram map<int, bigint>, event_date date"

_BINS_PER_POINT = 10
# 2 ** 14 hashes: exact up to 16,384 stations, with a standard error of 0.8% above that.
_THETA_LOG_SIZE = 14


def approx_summary_aggregates(accuracy: int) -> list[Column]:
    """Build the summary aggregates using approximate medians with a rank error of at most ``n / accuracy``."""
    return [
        F.count("*").alias("reading_count"),
        *(
            F.percentile_approx(median.column, 0.5, accuracy).alias(median.name)
            for median in MEDIANS
        ),
        F.avg("ffwi").alias("AverageFFWI"),
    ]


def region_overview(readings: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Summarise all valid readings per region in a single pass."""
    return aggregate_by_region(
        with_ffwi(filter_valid(readings)), [], *approx_summary_aggregates(accuracy)
    )


def daily_histograms(readings: DataFrame) -> DataFrame:
    """Build FFWI histograms of risk readings per region and day, rounded to 0.1 (at most 1,001 bins).

    FFWI has a fixed range, so unlike sampled sketches these histograms merge without additional error.
    """
    nearest_bin = F.rint(F.col("ffwi") * _BINS_PER_POINT).cast("int").alias("bin")
    entries = F.sort_array(F.collect_list(F.struct("bin", "readings")))
    return (
        aggregate_by_region(
            readings, ["event_date", nearest_bin], F.count("*").alias("readings")
        )
        .groupBy("region", "event_date")
        .agg(F.map_from_entries(entries).alias("histogram"))
    )


def weekly_percentiles(
    histograms: DataFrame, percentiles: tuple[int, ...] = (50, 90, 97)
) -> DataFrame:
    """Estimate FFWI percentiles to within 0.05 per region and week. Weeks start on Monday."""
    week_window = Window.partitionBy("region", "week_start")
    week_start = F.date_sub("event_date", F.weekday("event_date"))

    def estimate_percentile(percentile: int) -> Column:
        reaches_rank = F.col("so_far") * 100 >= F.col("total") * percentile
        return (F.min(F.when(reaches_rank, F.col("bin"))) / _BINS_PER_POINT).alias(
            f"p{percentile}_ffwi"
        )

    return (
        histograms.select(
            "region",
            week_start.alias("week_start"),
            F.explode("histogram").alias("bin", "n"),
        )
        .withColumns(
            {
                "so_far": F.sum("n").over(week_window.orderBy("bin")),
                "total": F.sum("n").over(week_window),
            }
        )
        .groupBy("region", "week_start")
        .agg(F.sum("n").alias("reading_count"), *map(estimate_percentile, percentiles))
    )


def estimate_active_stations(readings: DataFrame) -> DataFrame:
    """Estimate distinct station counts per day and trailing week from station readings.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect the estimates.
    """
    is_same_day = F.col("days_on") == 0

    def estimate_distinct(sketches: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketches, _THETA_LOG_SIZE))

    return (
        readings.groupBy("event_date")
        .agg(
            F.count("*").alias("readings"),
            F.theta_sketch_agg(F.xxhash64(*STATION), _THETA_LOG_SIZE).alias("sketch"),
        )
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("event_date", "days_on").alias("event_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("readings"))).alias("reading_count"),
            estimate_distinct(F.when(is_same_day, F.col("sketch"))).alias(
                "day_stations"
            ),
            estimate_distinct(F.col("sketch")).alias("week_stations"),
        )
        .filter(F.isnotnull("reading_count"))
    )


def find_heavy_hitters(readings: DataFrame, min_percent: int = 2) -> DataFrame:
    """Find stations that account for at least ``min_percent`` of a day's station readings.

    Per-station counts are partially aggregated before the shuffle, so exact counts cost nothing extra.
    Only each day's top ``100 / min_percent`` stations can qualify, so only those are joined to the totals.
    """
    reading_count = F.col("estimated_readings")
    counts = materialise(
        readings.groupBy("event_date", *STATION).agg(
            F.count("*").alias("estimated_readings")
        )
    )
    totals = counts.groupBy("event_date").agg(
        F.sum(reading_count).alias("total_readings")
    )
    rank_window = Window.partitionBy("event_date").orderBy(
        reading_count.desc(), *STATION
    )
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 100 // min_percent)
        .drop("place")
        .join(totals, "event_date")
        .filter(reading_count * 100 >= F.col("total_readings") * min_percent)
    )
