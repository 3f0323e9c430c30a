"""Regional forecasts: next-day mean FFWI and the probability of high risk three hours ahead."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embergrid.functions import clock
from embergrid.functions.fire_index import HIGH_READING_THRESHOLD
from embergrid.models.learning import (
    ModelResult,
    clamp_percentage,
    fit_and_save_model,
    report_metrics,
    rmse,
)
from embergrid.operators.periods import aggregate_reporting_hours, find_active_periods
from embergrid.operators.readings import MEASURES, prepare_risk_readings
from embergrid.operators.regions import aggregate_by_region
from embergrid.scaling.workspace import materialise

_SIGNALS = ("ffwi", *MEASURES)
_LATE_SIGNALS = tuple(f"late_{name}" for name in _SIGNALS)
# Exponential decay time constant for the weights in the "late" means, measured back from the end of the day.
_DECAY_HOURS = 3


def _build_region_day_features(readings: DataFrame) -> DataFrame:
    """Build features per region and day, labelled with the next day's ``actual_ffwi`` where available."""
    weight = F.exp((clock.day_fraction("event_time") - 1) * 24 / _DECAY_HOURS)
    weighted_means = (
        F.sum(F.col(name) * F.col("weight")) / F.sum("weight") for name in _SIGNALS
    )
    region_days = aggregate_by_region(
        prepare_risk_readings(readings).withColumn("weight", weight),
        ["event_date"],
        F.count("*").alias("readings"),
        *(F.avg(name).alias(name) for name in _SIGNALS),
        *(mean.alias(name) for mean, name in zip(weighted_means, _LATE_SIGNALS)),
    )
    region_window = Window.partitionBy("region").orderBy("event_date")
    next_date = F.date_add("event_date", 1)
    has_next_day = F.lead("event_date").over(region_window) == next_date
    derived_columns = {
        "usual_ffwi": F.avg("ffwi").over(region_window),
        "next_date": next_date,
        "actual_ffwi": F.when(has_next_day, F.lead("ffwi").over(region_window)),
    }
    return materialise(region_days.withColumns(derived_columns))


def _forecast_from(region_days: DataFrame, first_day: date, output: str) -> DataFrame:
    """Train on the days before ``first_day`` and forecast each day from then on."""
    in_forecast_period = F.col("next_date") >= first_day
    prediction = fit_and_save_model(
        region_days.filter(~in_forecast_period & F.isnotnull("actual_ffwi")),
        LinearRegression(solver="normal", regParam=0.1),
        features=[*_SIGNALS, *_LATE_SIGNALS, "usual_ffwi"],
        label="actual_ffwi",
        fallback=F.col("late_ffwi"),
        output=output,
    )
    return region_days.filter(in_forecast_period).select(
        "region",
        F.col("next_date").alias("event_date"),
        "actual_ffwi",
        F.col("ffwi").alias("previous_ffwi"),
        clamp_percentage(prediction).alias("predicted_ffwi"),
    )


def forecast_next_day(readings: DataFrame, test_from: date, output: str) -> ModelResult:
    """Train on the days before ``test_from`` and backtest day-ahead forecasts on the rest.

    The model is a ridge regression on the previous day's mean conditions, its late-day means (which
    capture the weather trend) and the region's historical mean FFWI. It is saved to the new
    directory ``output``, along with its RMSE and that of two naive baselines.
    """
    region_days = _build_region_day_features(readings)
    actual = F.col("actual_ffwi")
    forecasts = _forecast_from(region_days, test_from, output).filter(
        actual.isNotNull()
    )
    training_df = region_days.filter(F.col("event_date") < test_from)
    (training_mean,) = training_df.agg(
        F.sum(F.col("readings") * F.col("ffwi")) / F.sum("readings")
    ).first()
    metrics_df = forecasts.agg(
        rmse(F.col("predicted_ffwi"), actual).alias("rmse"),
        rmse(F.col("previous_ffwi"), actual).alias("rmse_previous_day"),
        rmse(F.lit(training_mean), actual).alias("rmse_training_mean"),
    )
    return report_metrics(forecasts, metrics_df.first().asDict(), output)


def outlook(readings: DataFrame, output: str, day: date | None = None) -> ModelResult:
    """Train the next-day model on all data before ``day`` and forecast that day.

    ``day`` defaults to the day after the network's last active day.
    """
    if day is None:
        periods = find_active_periods(
            aggregate_reporting_hours(readings), F.bit_count("hours")
        )
        day = max(
            (end_date for _, end_date in periods), default=date(1970, 1, 1)
        ) + timedelta(days=1)
    forecasts = _forecast_from(_build_region_day_features(readings), day, output)
    return report_metrics(
        forecasts.filter(F.col("event_date") == day).drop("actual_ffwi"), {}, output
    )


def warn_of_high_risk(
    readings: DataFrame, test_from: date, output: str, lead_hours: int = 3
) -> ModelResult:
    """Predict the probability of a high reading ``lead_hours`` ahead, from ``test_from`` onwards.

    The model is a logistic regression trained on earlier data. Its features are the hourly conditions,
    their change from the preceding hours, the reading count and the time of day. It is saved to the
    new directory ``output``, along with its area under the ROC curve.
    """
    region_hours = aggregate_by_region(
        prepare_risk_readings(readings),
        [clock.slot("event_time", clock.HOUR).alias("hour")],
        F.count("*").alias("readings"),
        F.max("ffwi").alias("peak"),
        *(F.avg(name).alias(name) for name in _SIGNALS),
    )
    region_window = Window.partitionBy("region").orderBy("hour")
    lookback_window = region_window.rangeBetween(-lead_hours, -1)
    label_window = region_window.rangeBetween(lead_hours, lead_hours)
    change_features = {
        f"{name}_change": F.coalesce(
            F.col(name) - F.avg(name).over(lookback_window), F.lit(0.0)
        )
        for name in ("peak", *_SIGNALS)
    }
    first_test_hour = F.unix_date(F.lit(test_from)) * 24
    examples = materialise(
        region_hours.withColumns(
            {
                **change_features,
                "became_high": F.max("peak").over(label_window)
                >= HIGH_READING_THRESHOLD,
            }
        ).dropna()
    )
    angle = F.col("hour") * (math.tau / 24)
    probability = fit_and_save_model(
        examples.filter(F.col("hour") + lead_hours < first_test_hour),
        LogisticRegression(maxIter=20, regParam=0.001, tol=1e-4),
        features=[
            "peak",
            *_SIGNALS,
            *change_features,
            F.log("readings"),
            F.sin(angle),
            F.cos(angle),
        ],
        label="became_high",
        fallback=F.col("peak") / 100,
        output=output,
    )
    predictions = examples.filter(F.col("hour") >= first_test_hour).select(
        "region",
        F.timestamp_seconds(F.col("hour") * clock.HOUR).alias("hour_start"),
        "became_high",
        probability.alias("probability"),
    )
    labelled_df = predictions.withColumn("label", F.col("became_high").cast("double"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    return report_metrics(predictions, {"area_under_roc": roc_auc}, output)
