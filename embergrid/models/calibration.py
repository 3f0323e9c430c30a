"""Joint estimation of station temperature offsets from differences between neighbouring stations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.operators.proximity import OTHER, join_within_radius
from embergrid.operators.readings import (
    STATION,
    filter_valid,
    has_valid_coordinates,
    prepare_station_readings,
)
from embergrid.operators.regions import CENTRE, with_centre
from embergrid.operators.stations import NEIGHBOUR_RADIUS_M
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise, materialise_with_metrics

_HOURS = range(24)
_BLOCK_DAYS = 16
_STATIONS_PER_BUCKET = 32
# Jacobi-preconditioned residual: the correction that zeroes a station's residual with all others fixed.
_CORRECTION_SQL = "residual / (links + 1)"


def station_links(
    readings: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M, min_hours: int = 24
) -> DataFrame:
    """Return the mean temperature ``difference`` for each pair of stations within ``radius_m``.

    Each pair appears once, in one direction, and must have at least ``min_hours`` clock hours in
    common. Hourly means are joined in multi-day blocks. A station's block is shuffled once per bucket
    of nearby stations that contains its neighbours, rather than once per neighbour.
    """
    hourly_means = (
        F.avg(F.when(F.col("hour") == hour, F.col("temperature"))) for hour in _HOURS
    )
    blocks = materialise(
        prepare_station_readings(filter_valid(readings).filter(has_valid_coordinates()))
        .withColumn("hour", clock.utc_hour("event_time"))
        .groupBy(*STATION, "event_date")
        .agg(F.array(*hourly_means).alias("means"))
        .groupBy(
            *STATION, F.floor(F.unix_date("event_date") / _BLOCK_DAYS).alias("block")
        )
        .agg(
            F.map_from_entries(F.collect_list(F.struct("event_date", "means"))).alias(
                "days"
            ),
            F.sum(F.size(F.array_compact("means"))).alias("hours"),
        )
    )
    eligible_stations = (
        blocks.groupBy(*STATION)
        .agg(F.sum("hours").alias("hours"))
        .filter(F.col("hours") >= min_hours)
    )
    stations = materialise(_assign_salted_buckets(eligible_stations))
    neighbours = (
        join_within_radius(stations.drop("pack"), stations, radius_m)
        .filter(F.array(*STATION) < F.array(*OTHER))
        .groupBy(*STATION, "pack")
        .agg(F.collect_list(F.array(*OTHER)).alias("partners"))
    )
    bucket_blocks = (
        blocks.join(stations, list(STATION))
        .groupBy("pack", "block")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.array(*STATION), "days"))
            ).alias("members")
        )
    )
    differences = [F.col("own")[hour] - F.col("theirs")[hour] for hour in _HOURS]
    return (
        neighbours.join(blocks, list(STATION))
        .join(bucket_blocks, ["pack", "block"])
        .withColumn("partner", F.explode("partners"))
        .select(
            *STATION,
            "partner",
            "days",
            F.try_element_at("members", "partner").alias("their_days"),
        )
        .select("*", F.explode("days").alias("day", "own"))
        .withColumn("theirs", F.try_element_at("their_days", "day"))
        .groupBy(
            *STATION,
            *(F.col("partner")[axis].alias(name) for axis, name in enumerate(OTHER)),
        )
        .agg(
            F.sum(sum(F.coalesce(diff, F.lit(0.0)) for diff in differences)).alias(
                "total"
            ),
            F.sum(sum(diff.isNotNull().cast("int") for diff in differences)).alias(
                "hours"
            ),
        )
        .filter(F.col("hours") >= min_hours)
        .select(*STATION, *OTHER, (F.col("total") / F.col("hours")).alias("difference"))
    )


def _assign_salted_buckets(stations: DataFrame) -> DataFrame:
    """Assign each station a bucket (``pack``) by region, salting dense regions to limit bucket size."""
    station_regions = with_centre(stations)
    bucket_counts = station_regions.groupBy(*CENTRE).agg(
        F.ceil(F.count("*") / _STATIONS_PER_BUCKET).alias("packs")
    )
    bucket = F.xxhash64(*CENTRE, F.pmod(F.xxhash64(*STATION), "packs"))
    return look_up(station_regions, bucket_counts, CENTRE).select(
        *STATION, bucket.alias("pack")
    )


def solve_offsets(links: DataFrame, tolerance: float = 0.04) -> DataFrame:
    """Solve for the offsets ``b`` that minimise ``sum((b_i - b_j - difference)^2) + sum(b_i^2)``.

    This is a sparse linear system with one row per station. It is solved with the conjugate gradient
    variant of Chronopoulos and Gear (1989), which needs one pass over the links per iteration and
    collects only three scalars to the driver. The maximum absolute residual bounds the error of
    every offset, so iteration stops once it is within ``tolerance``.
    """
    source_id, target_id = (
        F.concat_ws("_", *position) for position in (STATION, OTHER)
    )
    links = materialise(links)
    bidirectional_links = links.union(
        links.select(*OTHER, *STATION, -F.col("difference"))
    )
    state = bidirectional_links.groupBy(source_id.alias("station")).agg(
        *(F.max(name).alias(name) for name in STATION),
        F.count("*").alias("links"),
        F.sum("difference").alias("residual"),
        *(F.lit(0.0).alias(name) for name in ("bias", "direction", "direction_effect")),
    )
    # Partition and cache the edges by source station so that each iteration's join does not reshuffle them.
    edges = bidirectional_links.select(
        source_id.alias("station"), target_id.alias("receiver")
    )
    edges = edges.repartition("station").sortWithinPartitions("station").persist()
    metric_exprs = {
        "worst": F.expr("max(abs(residual))"),
        "size": F.expr(f"sum(residual * {_CORRECTION_SQL})"),
        "curvature": F.expr(f"sum(effect * {_CORRECTION_SQL})"),
    }
    try:
        residual_norm_sq = step_size = math.inf
        while True:
            state, metrics = materialise_with_metrics(
                _with_residual_reduction(state, edges), **metric_exprs
            )
            if (metrics["worst"] or 0) <= tolerance:
                return state.select(*STATION, F.col("links").cast("int"), "bias")
            momentum, residual_norm_sq = (
                metrics["size"] / residual_norm_sq,
                metrics["size"],
            )
            step_size = residual_norm_sq / (
                metrics["curvature"] - momentum * residual_norm_sq / step_size
            )
            state = _conjugate_gradient_step(state, momentum, step_size)
    finally:
        edges.unpersist()


def _with_residual_reduction(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``effect``, the reduction in each residual if all stations apply their correction."""
    corrections = state.selectExpr("station", f"{_CORRECTION_SQL} AS received")
    neighbour_corrections = edges.join(corrections, "station").selectExpr(
        "receiver AS station", "received"
    )
    return (
        state.unionByName(neighbour_corrections, allowMissingColumns=True)
        .groupBy("station")
        .sum()
        .toDF(*state.columns, "received")
        .selectExpr(*state.columns, "residual - received AS effect")
    )


def _conjugate_gradient_step(
    state: DataFrame, momentum: float, step_size: float
) -> DataFrame:
    """Update the search direction, then update the bias and residual for a step of ``step_size`` along it."""
    direction = f"({_CORRECTION_SQL} + {momentum}D * direction)"
    direction_effect = f"(effect + {momentum}D * direction_effect)"
    return state.selectExpr(
        "station",
        *STATION,
        "links",
        f"residual - {step_size}D * {direction_effect} AS residual",
        f"bias + {step_size}D * {direction} AS bias",
        f"{direction} AS direction",
        f"{direction_effect} AS direction_effect",
    )
