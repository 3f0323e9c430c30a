"""Spatial joins and neighbour searches on geographic positions.

Space is bucketed into cubes twice as wide as the search radius, so each search probes eight cubes
with an ordinary equi-join. In dense areas, searches operate on groups of positions instead of
on all pairs. Results are exact in either case.
"""

from collections.abc import Mapping, Sequence
from itertools import product
from math import sin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import grid
from embergrid.functions.binding import expand_struct, reusable
from embergrid.operators.readings import STATION
from embergrid.scaling.joins import null_safe_join, look_up
from embergrid.scaling.workspace import materialise, materialise_with_metrics

OTHER = ("other_latitude", "other_longitude")

_AXES = ("x", "y", "z")
# Allows for rounding errors and for ties between distances that round to the same millimetre.
_DISTANCE_TOLERANCE_M = 0.002
_PROBES_PER_SALT = 10_000
_SUBCUBES_PER_SIDE = 4
_CELLS_PER_RADIUS = 6
# Above this many points, a cube is subdivided and a tile's points share searches through proxies.
_DENSE_CUBE_THRESHOLD = 16


def _with_cartesian_coords(points: DataFrame) -> DataFrame:
    return points.select("*", expand_struct(grid.earth_centred(*STATION)))


@reusable
def _cube_key(side: float, shift: Sequence[float] = (0, 0, 0)) -> Column:
    return F.xxhash64(
        *(F.floor(F.col(axis) / side + offset) for axis, offset in zip(_AXES, shift))
    )


@reusable
def _explode_nearby_cubes(side: float) -> Column:
    """Explode to the keys of the eight cubes that cover everything within ``side / 2`` of a point."""
    return F.explode(
        F.array(*(_cube_key(side, shift) for shift in product((-0.5, 0.5), repeat=3)))
    )


def _bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for the point count and bounding box."""
    return [
        F.count("*").alias("points"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    ]


def _distances_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distances from a point to a bounding box."""
    offsets = [
        (F.col(f"min_{axis}") - F.col(axis), F.col(axis) - F.col(f"max_{axis}"))
        for axis in _AXES
    ]
    min_squared = sum(F.greatest(*pair, F.lit(0.0)) ** 2 for pair in offsets)
    max_squared = sum(F.least(*pair) ** 2 for pair in offsets)
    return F.sqrt(min_squared), F.sqrt(max_squared)


def _distance() -> Column:
    return grid.distance_m(*STATION, *OTHER)


def _rename_as_other(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed(dict(zip(STATION, OTHER)))


def join_within_radius(
    points: DataFrame, other_points: DataFrame, radius_m: float
) -> DataFrame:
    """Join ``points`` to the ``other_points`` that are at most ``radius_m`` away.

    The coordinates of ``other_points`` are renamed to ``other_latitude`` and ``other_longitude``.
    """
    side = 2 * (radius_m + _DISTANCE_TOLERANCE_M)
    # Set the partition count explicitly: in dense areas a small input fans out into many pairs.
    num_partitions = int(
        other_points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    other_points = other_points.repartition(num_partitions, *STATION)
    probes = _rename_as_other(
        _with_cartesian_coords(other_points)
        .withColumn("cube", _explode_nearby_cubes(side))
        .drop(*_AXES)
    )
    indexed_points = (
        _with_cartesian_coords(points).withColumn("cube", _cube_key(side)).drop(*_AXES)
    )
    candidate_pairs = look_up(
        probes, indexed_points, ["cube"], rows_per_salt=_PROBES_PER_SALT
    )
    return candidate_pairs.filter(_distance() <= radius_m).drop("cube")


def join_nearest_station(
    positions: DataFrame, stations: DataFrame, radius_m: float
) -> DataFrame:
    """Add the ``station_id`` of the nearest station within ``radius_m``, and its ``distance_m``.

    Distances are compared to the millimetre, with ties broken by the lowest id. Positions must be
    unique in both inputs. Cubes are subdivided while any is dense with stations, and each position
    probes only the subcubes that could contain its nearest station.
    """
    side = 2 * (radius_m + _DISTANCE_TOLERANCE_M)
    positions = materialise(positions)
    stations = materialise(_with_cartesian_coords(stations))
    probes = _with_cartesian_coords(positions.select(*STATION)).withColumn(
        "cube", _explode_nearby_cubes(side)
    )
    while side > _DISTANCE_TOLERANCE_M and _has_dense_cube(stations, side):
        probes = materialise(_refine_probes_to_subcubes(probes, stations, side))
        side /= _SUBCUBES_PER_SIDE

    indexed_stations = _rename_as_other(
        stations.withColumn("cube", _cube_key(side)).drop(*_AXES)
    )
    distance_mm = F.floor(F.col("distance_m") * 1000 + 0.5)
    nearest = F.min(F.struct(distance_mm, "station_id", "distance_m"))
    matches = (
        look_up(probes.drop(*_AXES), indexed_stations, ["cube"])
        .withColumn("distance_m", _distance())
        .filter(F.col("distance_m") <= radius_m)
        .groupBy(*STATION)
        .agg(*(nearest[name].alias(name) for name in ("station_id", "distance_m")))
    )
    return positions.join(matches, list(STATION), "left")


def _has_dense_cube(stations: DataFrame, side: float) -> bool:
    return (
        not stations.groupBy(_cube_key(side))
        .count()
        .filter(F.col("count") > _DENSE_CUBE_THRESHOLD)
        .isEmpty()
    )


def _refine_probes_to_subcubes(
    probes: DataFrame, stations: DataFrame, side: float
) -> DataFrame:
    """Refine probes from cubes to subcubes, pruning those beyond the nearest sampled station."""
    sample_station = F.min_by(F.struct(*_AXES), F.xxhash64(*STATION)).alias("known")
    subcubes = stations.groupBy(
        _cube_key(side).alias("cube"),
        _cube_key(side / _SUBCUBES_PER_SIDE).alias("part"),
    )
    sample_distance = F.sqrt(
        sum((F.col(axis) - F.col(f"known.{axis}")) ** 2 for axis in _AXES)
    )
    subcube_distance, _ = _distances_to_box()
    return (
        look_up(
            probes, subcubes.agg(*_bounding_box_aggregates(), sample_station), ["cube"]
        )
        .select(
            *STATION,
            "part",
            subcube_distance.alias("to_part"),
            sample_distance.alias("to_known"),
        )
        .withColumn("to_known", F.min("to_known").over(Window.partitionBy(*STATION)))
        .filter(F.col("to_part") <= F.col("to_known") + _DISTANCE_TOLERANCE_M)
        .select(*STATION, F.col("part").alias("cube"))
        .transform(_with_cartesian_coords)
    )


def _chord_length(distance_m: float) -> float:
    return 2 * grid.EARTH_RADIUS_M * sin(distance_m / (2 * grid.EARTH_RADIUS_M))


def reach_of(centres: DataFrame, positions: DataFrame, radius_m: float) -> DataFrame:
    """Pair each centre's position with every ``source`` (cell or position) within ``radius_m``.

    A cell fully inside the radius is a single source, however many positions it contains. Per-position
    distances are computed only in boundary cells, where each position is its own source.
    :func:`_source_keys` returns the two source keys a position can match on.
    """
    side = radius_m / _CELLS_PER_RADIUS
    cell_members = _with_cartesian_coords(positions).withColumn("cell", _cube_key(side))
    cells = cell_members.groupBy("cell").agg(
        *_bounding_box_aggregates(), F.min(F.struct(*STATION)).alias("known")
    )
    min_distance, max_distance = _distances_to_box()
    candidate_cells = materialise(
        _with_cartesian_coords(
            join_within_radius(
                centres, cells.select("*", "known.*").drop("known"), radius_m + 2 * side
            )
        )
        .filter(min_distance <= _chord_length(radius_m) + _DISTANCE_TOLERANCE_M)
        .select(
            *STATION,
            "cell",
            (max_distance <= _chord_length(radius_m) - _DISTANCE_TOLERANCE_M).alias(
                "inside"
            ),
        )
    )
    point_sources = _rename_as_other(
        cell_members.select("cell", *STATION, _source_keys()[1].alias("source"))
    )
    boundary_pairs = look_up(
        candidate_cells.filter("NOT inside"),
        point_sources,
        ["cell"],
        rows_per_salt=_PROBES_PER_SALT,
    )
    interior_cells = candidate_cells.filter("inside").select(
        *STATION, _source_keys()[0].alias("source")
    )
    return interior_cells.union(
        boundary_pairs.filter(_distance() <= radius_m).select(*STATION, "source")
    )


def _source_keys() -> Column:
    """Return a position's two source keys: one for its whole ``cell`` and one for the position itself."""
    parts = (F.lit(None).cast("long"), F.xxhash64(*STATION))
    return F.array(*(F.struct("cell", part.alias("part")) for part in parts))


def with_neighbour_medians(
    points: DataFrame, key: str, median_columns: Mapping[str, str], radius_m: float
) -> DataFrame:
    """Add the number of ``neighbours`` and the lower medians of their values.

    Neighbours are the other points with an equal ``key``, such as a date, at most ``radius_m`` away.
    ``median_columns`` maps each input column, which must hold finite doubles, to its output column.

    The spatial search runs once over the distinct positions, regardless of the number of keys. Values
    are then joined as counts per source. Positions with the same neighbourhood, themselves included,
    share two median candidates; excluding a point's own value determines which one applies.
    """
    points = materialise(points)
    positions = materialise(with_proxy(points.select(*STATION).distinct(), radius_m))
    points = points.join(positions, list(STATION))
    proxies = points.groupBy("proxy").agg(
        F.min(key).alias("first_key"), F.max(key).alias("last_key")
    )
    nearby_sources = reach_of(
        proxies.select("proxy.*"), positions.drop("proxy"), radius_m
    )
    nearby_sources = nearby_sources.select(
        F.struct(*STATION).alias("proxy"), "source"
    ).join(proxies, "proxy")

    value_counts = (
        _with_cartesian_coords(points)
        .withColumn("cell", _cube_key(radius_m / _CELLS_PER_RADIUS))
        .withColumn("source", F.explode(_source_keys()))
        .select(
            "source",
            key,
            F.posexplode(F.array(*median_columns)).alias("measure", "value"),
        )
        .groupBy("source", key, "measure", "value")
        .count()
    )
    # Set the partition count explicitly: in dense areas a small input fans out into many rows.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    neighbourhood_counts = (
        look_up(
            nearby_sources.repartition(num_partitions, "proxy"),
            value_counts,
            ["source"],
            rows_per_salt=_PROBES_PER_SALT,
        )
        .filter(F.col(key).between(F.col("first_key"), F.col("last_key")))
        .select("proxy", key, "measure", "value", "count")
    )

    def leave_one_out_median(measure_index: int, name: str) -> Column:
        low = F.col(f"low_{measure_index}")
        high = F.col(f"high_{measure_index}")
        return F.when(
            F.col("neighbours") > 0, F.when(F.col(name) > low, low).otherwise(high)
        )

    median_exprs = (
        leave_one_out_median(i, name).alias(alias)
        for i, (name, alias) in enumerate(median_columns.items())
    )
    joined = null_safe_join(
        points,
        _median_candidates(neighbourhood_counts, ["proxy", key], len(median_columns)),
        ["proxy", key],
        "inner",
    )
    return joined.select(*points.columns, "neighbours", *median_exprs).drop("proxy")


def _median_candidates(
    value_counts: DataFrame, keys: Sequence[str], num_measures: int
) -> DataFrame:
    """Compute the two leave-one-out median candidates for each measure from value counts."""
    window = Window.partitionBy(*keys, "measure")
    rank_columns = {
        "rank": F.sum("count").over(window.orderBy("value")),
        "total": F.sum("count").over(window),
    }

    def middle_value(measure_index: int, rank_offset: int) -> Column:
        reaches_rank = (F.col("measure") == measure_index) & (
            F.col("rank") >= F.shiftright("total", 1) + rank_offset
        )
        return F.min(F.when(reaches_rank, F.col("value")))

    candidates = (
        middle_value(measure_index, rank_offset).alias(f"{prefix}_{measure_index}")
        for measure_index in range(num_measures)
        for rank_offset, prefix in enumerate(("low", "high"))
    )
    neighbour_count = (F.max("total") - 1).cast("int").alias("neighbours")
    return (
        value_counts.withColumns(rank_columns)
        .groupBy(*keys)
        .agg(neighbour_count, *candidates)
    )


def with_proxy(points: DataFrame, radius_m: float) -> DataFrame:
    """Add a ``proxy``: a representative position with exactly the same points within ``radius_m``.

    Neighbourhoods within a small tile can differ only near the radius boundary. In a dense tile,
    points with the same boundary neighbours share a proxy. Elsewhere each point is its own proxy.
    """
    position = F.struct(*STATION)
    tile_side = radius_m / 16
    cartesian_points = _with_cartesian_coords(points.select(*STATION))
    tile_members = cartesian_points.withColumn("tile", _cube_key(tile_side))
    dense_tiles, metrics = materialise_with_metrics(
        tile_members.groupBy("tile")
        .agg(*_bounding_box_aggregates())
        .filter(F.col("points") > _DENSE_CUBE_THRESHOLD),
        tiles=F.count("*"),
    )
    if not metrics["tiles"]:
        return points.withColumn("proxy", position)

    side = 2 * (radius_m + 2 * tile_side)
    tile_corners = dense_tiles.withColumns(
        {axis: F.col(f"min_{axis}") for axis in _AXES}
    )
    indexed_tiles = tile_corners.withColumn("cube", _cube_key(side)).drop(*_AXES)
    chord = _chord_length(radius_m)
    min_distance, max_distance = _distances_to_box()
    boundary_points = (
        look_up(
            cartesian_points.withColumn("cube", _explode_nearby_cubes(side)),
            indexed_tiles,
            ["cube"],
        )
        .filter(
            (min_distance <= chord + _DISTANCE_TOLERANCE_M)
            & (max_distance >= chord - _DISTANCE_TOLERANCE_M)
        )
        .select("tile", *STATION)
    )
    dense_points = look_up(
        tile_members.select("tile", *STATION), dense_tiles.select("tile"), ["tile"]
    )
    signatures = materialise(
        look_up(
            dense_points,
            _rename_as_other(boundary_points),
            ["tile"],
            "left",
            rows_per_salt=_PROBES_PER_SALT,
        )
        .groupBy("tile", *STATION)
        .agg(
            F.bit_xor(F.when(_distance() <= radius_m, F.xxhash64(*OTHER))).alias(
                "outlook"
            )
        )
    )
    group_keys = ["tile", "outlook"]
    proxies = look_up(
        signatures,
        signatures.groupBy(*group_keys).agg(F.min(position).alias("proxy")),
        group_keys,
    )
    return points.join(proxies.select(*STATION, "proxy"), list(STATION), "left").select(
        *points.columns, F.coalesce("proxy", position).alias("proxy")
    )
