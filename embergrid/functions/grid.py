"""Geospatial expressions for the 0.1-degree grid and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from embergrid.functions.binding import as_column, reusable

EARTH_RADIUS_M = 6_371_000.0

# Doubles of at least this magnitude use scientific notation when cast to string.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


@reusable
def tenths(degrees: Column | str) -> Column:
    """Convert a coordinate to whole tenths of a degree as a double, rounding half away from zero.

    Comparing against the cell boundary matches the decimal semantics of ``round`` without
    allocating a decimal for every row.
    """
    magnitude = F.abs(degrees)
    lower_tenths = F.rint(magnitude * 10 - 0.5)
    return F.signum(degrees) * (
        lower_tenths + (magnitude >= (lower_tenths + 0.5) / 10).cast("double")
    )


@reusable
def snap(degrees: Column | str) -> Column:
    """Snap a coordinate to the centre of its grid cell. Never returns ``-0.0``."""
    return tenths(degrees) / 10 + 0.0


def _format_centre(centre: Column) -> Column:
    fixed_point = F.when(
        F.abs(centre) >= _SCIENTIFIC_NOTATION_THRESHOLD,
        centre.try_cast("decimal(38,1)").cast("string"),
    )
    return F.coalesce(fixed_point, centre.cast("string"))


@reusable
def region_name(
    centre_latitude: Column | str, centre_longitude: Column | str
) -> Column:
    """Format snapped coordinates as a region name, such as ``45.6_-78.0``."""
    lat_text, lon_text = (
        _format_centre(as_column(coord))
        for coord in (centre_latitude, centre_longitude)
    )
    return F.concat(lat_text, F.lit("_"), lon_text)


@reusable
def region(latitude: Column | str, longitude: Column | str) -> Column:
    """Return the name of the region containing a position, or null if either coordinate is null."""
    return region_name(snap(latitude), snap(longitude))


@reusable
def on_globe(latitude: Column | str, longitude: Column | str) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


@reusable
def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance in metres between two positions using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


@reusable
def earth_centred(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert a position to Earth-centred Cartesian ``x``, ``y`` and ``z`` in metres.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return F.struct(
        (xy_radius * F.cos(F.radians(longitude))).alias("x"),
        (xy_radius * F.sin(F.radians(longitude))).alias("y"),
        (EARTH_RADIUS_M * F.sin(F.radians(latitude))).alias("z"),
    )
