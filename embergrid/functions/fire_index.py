"""Fire-weather indices, from 0 (no danger) to 100.

Temperature is in degrees Fahrenheit, humidity in percent and wind speed in miles per hour.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Index thresholds for individual readings and daily means.
HIGH_READING_THRESHOLD = 50.0
HIGH_DAY_THRESHOLD = 30.0
ELEVATED_DAY_THRESHOLD = 15.0

# Normalises the index to 100 for zero fuel moisture and a 30 mph wind.
_SCALE = 0.3002

# Handle nulls and NaN before clamping, because `least` skips nulls and ranks NaN highest:
# either would otherwise produce the maximum index.
_INDEX_SQL = """
CASE
  WHEN {h} IS NULL OR {w} IS NULL THEN NULL
  WHEN {h} >= 100D THEN 0D
  WHEN {t} IS NULL OR (100D - {h}) + {t} = 0D THEN NULL
  ELSE greatest(0D, least(100D, nanvl(
    (1D + {w}) / {scale}D * sqrt(greatest(0D, 1D - 2D * (100D - {h}) / ((100D - {h}) + {t}))),
    0D)))
END
"""


def ffwi_sql(temperature: str, humidity: str, wind_speed: str) -> str:
    """Return the SQL expression for :func:`ffwi`."""
    return _INDEX_SQL.format(
        t=f"({temperature})", h=f"({humidity})", w=f"({wind_speed})", scale=_SCALE
    )


def ffwi(
    temperature: str = "temperature",
    humidity: str = "humidity",
    wind_speed: str = "wind_speed",
) -> Column:
    """Compute the sensor network's fire-weather index from three column names or SQL expressions.

    Returns 0 for NaN or humidity of at least 100%. Returns null if a required measurement is
    missing or the temperature would cause division by zero.
    """
    return F.expr(ffwi_sql(temperature, humidity, wind_speed))


def register_ffwi(spark: SparkSession, name: str = "ffwi") -> None:
    """Register the index as the temporary function ``name(temperature, humidity, wind_speed)``.

    It is a SQL function, so Spark inlines it into the calling query.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t DOUBLE, h DOUBLE, w DOUBLE) "
        f"RETURNS DOUBLE RETURN {ffwi_sql('t', 'h', 'w')}"
    )


def standard_index(t: Column, h: Column, w: Column) -> Column:
    """Compute the moisture-based Fosberg (1978) index. Assumes physically plausible measurements."""
    # Equilibrium moisture content of dead fuel, by humidity band (Simard, 1968).
    moisture = (
        F.when(h < 10, 0.03229 + 0.281073 * h - 0.000578 * h * t)
        .when(h <= 50, 2.22749 + 0.160107 * h - 0.01478 * t)
        .otherwise(21.0606 + 0.005565 * h * h - 0.00035 * h * t - 0.483199 * h)
    )
    x = moisture / 30
    index = (1 - 2 * x + 1.5 * x * x - 0.5 * x * x * x) * F.sqrt(1 + w * w) / _SCALE
    return F.when(index < 0, 0.0).when(index > 100, 100.0).otherwise(index)
