"""Daily risk map: spatial interpolation, risk zones, risk events and distance to high risk.

Graph algorithms run on fixed-size map tiles that Spark distributes across the cluster. Each tile is
processed locally, and only results that cross tile boundaries are merged. Task memory therefore
does not depend on zone size or path length.
"""

from collections.abc import Sequence
from itertools import cycle, product

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import grid
from embergrid.functions.fire_index import ELEVATED_DAY_THRESHOLD, HIGH_DAY_THRESHOLD
from embergrid.operators import tile_kernels
from embergrid.operators.readings import has_valid_coordinates, prepare_risk_readings
from embergrid.operators.tile_kernels import (
    UNREACHED,
    label_local_components,
    relax_distances,
)
from embergrid.scaling.components import connected_components
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise, materialise_with_metrics

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tile_kernels)

# Tile width in cells and depth in days; both must be powers of two.
TILE_CELLS = 256
TILE_DAYS = 16

# Each cell-day is encoded as a single integer ID that sorts by date, then cell_y, then cell_x.
_AXIS_BITS = 12
_ROW_STRIDE = 1 << _AXIS_BITS
_DAY_STRIDE = _ROW_STRIDE * _ROW_STRIDE
_NEIGHBOUR_OFFSETS = tuple(
    dy * _ROW_STRIDE + dx for dy, dx in product((-1, 0, 1), repeat=2) if dy or dx
)
_FORWARD_OFFSETS = tuple(offset for offset in _NEIGHBOUR_OFFSETS if offset > 0)


def cell_risk(readings: DataFrame) -> DataFrame:
    """Aggregate raw readings to the mean FFWI per day and grid cell, indexed in tenths of a degree."""
    return (
        prepare_risk_readings(readings.where(has_valid_coordinates()))
        .groupBy(
            "event_date",
            grid.tenths("latitude").cast("int").alias("cell_y"),
            grid.tenths("longitude").cast("int").alias("cell_x"),
        )
        .agg(F.avg("ffwi").alias("mean_ffwi"))
    )


def fill_empty_cells(
    cells: DataFrame, radius: int = 2, min_sources: int = 3
) -> DataFrame:
    """Interpolate empty cells from observed ones within ``radius``, weighted by inverse squared distance."""
    offsets = F.sequence(F.lit(-radius), F.lit(radius))
    dy, dx = F.col("dy"), F.col("dx")
    weight = F.try_divide(F.lit(1.0), dy * dy + dx * dx)
    return (
        cells.withColumn("dy", F.explode(offsets))
        .withColumn("dx", F.explode(offsets))
        .groupBy(
            "event_date",
            (F.col("cell_y") + dy).alias("cell_y"),
            (F.col("cell_x") + dx).alias("cell_x"),
        )
        .agg(
            F.bool_or(weight.isNull()).alias("observed"),
            F.count("*").cast("int").alias("sources"),
            (F.sum(weight * F.col("mean_ffwi")) / F.sum(weight)).alias(
                "estimated_ffwi"
            ),
        )
        .where(~F.col("observed") & (F.col("sources") >= min_sources))
        .drop("observed")
    )


def find_risk_zones(
    cells: DataFrame, threshold: float = HIGH_DAY_THRESHOLD
) -> DataFrame:
    """Label each high-risk cell with the root cell and size of its zone, a connected component within a day."""
    labelled = _with_component_root(
        _encode_cells(cells, threshold), _FORWARD_OFFSETS, days=1
    )
    zone_sizes = labelled.groupBy("root").agg(F.count("*").alias("zone_cells"))
    return look_up(labelled, zone_sizes, ["root"]).select(
        _decode_date("cell").alias("event_date"),
        _decode_y("cell").alias("cell_y"),
        _decode_x("cell").alias("cell_x"),
        _decode_y("root").alias("zone_y"),
        _decode_x("root").alias("zone_x"),
        "zone_cells",
    )


def find_risk_events(
    cells: DataFrame, threshold: float = HIGH_DAY_THRESHOLD
) -> DataFrame:
    """Merge zones that share a cell on consecutive days into events, returning one row per event."""
    return (
        _with_component_root(
            _encode_cells(cells, threshold),
            (*_FORWARD_OFFSETS, _DAY_STRIDE),
            days=TILE_DAYS,
        )
        .groupBy("root", F.pmod("cell", F.lit(_DAY_STRIDE)))
        .agg(
            F.count("*").alias("days"),
            F.max("cell").alias("last"),
            F.max("mean_ffwi").alias("peak"),
        )
        .groupBy("root")
        .agg(
            F.max("last").alias("last"),
            F.sum("days").alias("cell_days"),
            F.count("*").alias("cells"),
            F.max("peak").alias("peak_ffwi"),
        )
        .select(
            _decode_date("root").alias("first_date"),
            _decode_y("root").alias("start_y"),
            _decode_x("root").alias("start_x"),
            _decode_date("last").alias("last_date"),
            "cell_days",
            "cells",
            "peak_ffwi",
        )
    )


def distance_to_high_risk(
    cells: DataFrame,
    elevated_threshold: float = ELEVATED_DAY_THRESHOLD,
    high_threshold: float = HIGH_DAY_THRESHOLD,
) -> DataFrame:
    """Compute each elevated cell's shortest distance in steps to a high-risk cell, via elevated cells only.

    Each iteration finds all shortest paths within each tile. The result has converged once no cell
    shared with another tile improves. Tile boundaries shift between iterations, so a path that
    repeatedly crosses a boundary does not need one iteration per crossing.
    """
    initial_distance = F.when(F.col("mean_ffwi") >= high_threshold, 0).otherwise(
        UNREACHED
    )
    distances = _encode_cells(cells, elevated_threshold).select(
        "cell", initial_distance.alias("steps")
    )
    for shift in cycle((TILE_CELLS // 2, 0)):
        relaxed = (
            _replicate_to_tiles(
                distances.select("cell", "steps"),
                _NEIGHBOUR_OFFSETS,
                days=1,
                shift=shift,
            )
            .groupBy("tile")
            .applyInPandas(
                lambda tile: relax_distances(tile, _NEIGHBOUR_OFFSETS),
                "cell bigint, steps int, shared boolean, copy int, tile bigint, improved boolean",
            )
        )
        distances, metrics = materialise_with_metrics(
            relaxed.where(F.col("copy") == 0),
            news=F.bool_or(F.col("shared") & F.col("improved")),
        )
        if not metrics["news"]:
            break
    return distances.select(
        _decode_date("cell").alias("event_date"),
        _decode_y("cell").alias("cell_y"),
        _decode_x("cell").alias("cell_x"),
        F.nullif("steps", F.lit(UNREACHED)).alias("step_count"),
    )


def _encode_cells(cells: DataFrame, threshold: float) -> DataFrame:
    day = F.unix_date("event_date").cast("long")
    cell_id = (
        day * _DAY_STRIDE
        + (F.col("cell_y") + _ROW_STRIDE // 2) * _ROW_STRIDE
        + F.col("cell_x")
        + _ROW_STRIDE // 2
    )
    return cells.where(F.col("mean_ffwi") >= threshold).select(
        cell_id.alias("cell"), "mean_ffwi"
    )


def _decode_date(cell_col: str) -> Column:
    return F.date_from_unix_date(F.shiftright(cell_col, 2 * _AXIS_BITS).cast("int"))


def _decode_y(cell_col: str) -> Column:
    return (
        F.shiftright(cell_col, _AXIS_BITS).bitwiseAND(_ROW_STRIDE - 1)
        - _ROW_STRIDE // 2
    ).cast("int")


def _decode_x(cell_col: str) -> Column:
    return (F.col(cell_col).bitwiseAND(_ROW_STRIDE - 1) - _ROW_STRIDE // 2).cast("int")


def _replicate_to_tiles(
    cells: DataFrame, offsets: Sequence[int], days: int, shift: int = TILE_CELLS // 2
) -> DataFrame:
    """Assign each cell to its own ``tile`` as ``copy`` 0 and replicate it to tiles reached by ``offsets``."""
    within_tile_mask = (days - 1) * _DAY_STRIDE + (TILE_CELLS - 1) * (_ROW_STRIDE + 1)
    target_cells = (
        F.col("cell") + (shift * (_ROW_STRIDE + 1) + offset) for offset in (0, *offsets)
    )
    tiles = F.array_distinct(
        F.array(*(cell.bitwiseAND(~within_tile_mask) for cell in target_cells))
    )
    # With a non-outer explode, Spark would infer a filter on `tiles` and evaluate it on every raw reading.
    exploded_tiles = F.posexplode_outer("tiles").alias("copy", "tile")
    return cells.withColumn("tiles", tiles).select(
        *cells.columns, (F.size("tiles") > 1).alias("shared"), exploded_tiles
    )


def _with_component_root(
    cells: DataFrame, offsets: Sequence[int], days: int
) -> DataFrame:
    """Add ``root``, the minimum cell ID in each connected component. ``offsets`` define adjacency."""
    labelled = materialise(
        _replicate_to_tiles(cells, offsets, days)
        .groupBy("tile")
        .applyInPandas(
            lambda tile: label_local_components(tile, offsets),
            "cell bigint, mean_ffwi double, shared boolean, copy int, tile bigint, patch bigint",
        )
    )
    # A cell shared by several tiles connects the local components it belongs to in each of them.
    boundary_edges = (
        labelled.where("shared")
        .groupBy("cell")
        .agg(F.collect_set("patch").alias("patches"))
        .select(
            F.explode("patches").alias("node"), F.array_min("patches").alias("link")
        )
    )
    roots = connected_components(boundary_edges).withColumnRenamed("node", "patch")
    return look_up(labelled.where(F.col("copy") == 0), roots, ["patch"], "left").select(
        "cell", "mean_ffwi", F.coalesce("root", "patch").alias("root")
    )
