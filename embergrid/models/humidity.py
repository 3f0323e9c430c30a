"""Impute missing humidity values."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.models.learning import (
    ModelResult,
    clamp_percentage,
    fit_and_save_model,
    report_metrics,
    rmse,
)
from embergrid.operators.readings import (
    MEASURES,
    DEFAULT_BOUNDS,
    STATION,
    prepare_station_readings,
)
from embergrid.scaling.joins import look_up
from embergrid.scaling.workspace import materialise, materialise_with_metrics

# Time constant for the interpolation weight, which decays exponentially with the gap to the nearest observed hour.
_DECAY_HOURS = 12


def impute_humidity(readings: DataFrame, test_from: date, output: str) -> ModelResult:
    """Impute missing humidity, and predict known values from ``test_from`` onwards for evaluation.

    Humidity is interpolated between the station's nearest other hours with an observed value. A
    linear model corrects the result using the reading's deviation from the interpolated temperature,
    and relies on temperature and wind alone across long gaps. The model is saved to the new
    directory ``output``, along with its RMSE on the held-out readings.

    To prevent leakage, humidity from a reading's own hour is never used to estimate it, even in training.
    """
    humidity = F.col("humidity")
    temperature = F.col("temperature")
    is_usable = (
        temperature.between(*DEFAULT_BOUNDS.temperature)
        & F.col("wind_speed").between(*DEFAULT_BOUNDS.wind_speed)
        & (humidity.isNull() | humidity.between(*DEFAULT_BOUNDS.humidity))
    )
    usable_readings = prepare_station_readings(readings.filter(is_usable)).withColumns(
        {
            "hour": clock.slot("event_time", clock.HOUR),
            "wanted": humidity.isNull() | (F.col("event_date") >= test_from),
        }
    )
    station_hours, training_means = materialise_with_metrics(
        _build_station_hour_features(usable_readings),
        humidity=F.avg(F.when(F.col("training"), humidity)),
    )

    weight = F.col("trust")
    interpolated_humidity = F.col("nearby_humidity")
    prediction = fit_and_save_model(
        station_hours.filter("training"),
        LinearRegression(solver="normal", regParam=0.01),
        features=[
            weight,
            weight * interpolated_humidity,
            weight * (temperature - F.col("nearby_temperature")),
            (1 - weight) * temperature,
            (1 - weight) * F.col("wind_speed"),
        ],
        label="humidity",
        fallback=weight * interpolated_humidity + (1 - weight) * 50,
        output=output,
    )
    hourly_features = station_hours.filter("wanted").select(
        *STATION, "hour", weight, interpolated_humidity, "nearby_temperature"
    )
    target_readings = (
        usable_readings.filter("wanted")
        .select("event_time", *STATION, *MEASURES, "hour")
        .distinct()
    )
    predictions = materialise(
        look_up(target_readings, hourly_features, [*STATION, "hour"]).select(
            "event_time",
            *STATION,
            *MEASURES,
            clamp_percentage(prediction).alias("estimated_humidity"),
        )
    )
    metrics_df = predictions.agg(
        F.count(humidity).alias("check_readings"),
        rmse(F.col("estimated_humidity"), humidity).alias("rmse"),
        rmse(F.lit(training_means["humidity"]), humidity).alias("rmse_training_mean"),
    )
    return report_metrics(predictions, metrics_df.first().asDict(), output)


def _build_station_hour_features(readings: DataFrame) -> DataFrame:
    """Compute hourly station means and values interpolated from the nearest other hours with humidity.

    Training on hourly aggregates prevents high-frequency stations from dominating the model.
    """
    has_humidity = F.isnotnull("humidity")
    station_hours = readings.groupBy(*STATION, "hour").agg(
        *(F.avg(F.when(has_humidity, F.col(name))).alias(name) for name in MEASURES),
        F.bool_or("wanted").alias("wanted"),
    )

    def find_nearest_hour(sort_order: Column) -> Column:
        preceding_window = (
            Window.partitionBy(*STATION)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        observation = F.when(
            has_humidity, F.struct("hour", "humidity", "temperature", "wanted")
        )
        return F.last(observation, ignorenulls=True).over(preceding_window)

    endpoints = (F.col("before"), F.col("after"))
    distances = [F.abs(endpoint["hour"] - F.col("hour")) for endpoint in endpoints]

    def interpolate(name: str) -> Column:
        interpolated = (
            endpoints[0][name] * distances[1] + endpoints[1][name] * distances[0]
        ) / sum(distances)
        return F.coalesce(
            interpolated, *(endpoint[name] for endpoint in endpoints), F.lit(0.0)
        )

    return station_hours.withColumns(
        {
            "before": find_nearest_hour(F.asc("hour")),
            "after": find_nearest_hour(F.desc("hour")),
        }
    ).select(
        *station_hours.columns,
        F.coalesce(F.exp((1 - F.least(*distances)) / _DECAY_HOURS), F.lit(0.0)).alias(
            "trust"
        ),
        interpolate("humidity").alias("nearby_humidity"),
        interpolate("temperature").alias("nearby_temperature"),
        (~F.greatest("wanted", *(endpoint["wanted"] for endpoint in endpoints))).alias(
            "training"
        ),
    )
