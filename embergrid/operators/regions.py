"""Aggregation by region.

Readings are grouped by their region's numeric centre coordinates, and region names are added after
aggregation. This avoids formatting and shuffling a string for every reading.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions import grid
from embergrid.operators.readings import STATION, has_position

CENTRE = ("centre_latitude", "centre_longitude")


def with_centre(readings: DataFrame) -> DataFrame:
    """Add each reading's region centre; both columns are null if either input coordinate is null."""
    return readings.withColumns(
        {
            centre_col: F.when(has_position(), grid.snap(coord_col))
            for centre_col, coord_col in zip(CENTRE, STATION)
        }
    )


def with_region_name(df: DataFrame) -> DataFrame:
    """Replace the centre coordinates with the ``region`` name, as the first column."""
    return df.select(grid.region_name(*CENTRE).alias("region"), "*").drop(*CENTRE)


def aggregate_by_region(
    readings: DataFrame, keys: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Aggregate readings by ``region`` and any additional grouping ``keys``."""
    return with_region_name(
        with_centre(readings).groupBy(*CENTRE, *keys).agg(*aggregates)
    )
