"""Shared helpers for training, saving, applying and evaluating supervised models."""

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embergrid.functions.binding import as_column
from embergrid.sources import files

log = logging.getLogger(__name__)

_FALLBACK_FILE = "model/fallback.json"


class ModelResult(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def fit_and_save_model(
    training_df: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    features: Sequence[Column | str],
    label: str,
    fallback: Column,
    output: str,
) -> Column:
    """Fit and save a model, and return its prediction as an expression over the input columns.

    The expression runs in generated code rather than as a UDF. For a classifier it gives the
    positive-class probability. If the labels do not vary, training is skipped: ``fallback`` is
    saved as the model, which :func:`report_metrics` flags.

    ``training_df`` is scanned several times.
    """
    min_label, max_label = training_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        log.warning(
            "too little history to train the model for %s; using a rule of thumb",
            output,
        )
        fallback_metadata = {
            "label": label,
            "rule": training_df.select(fallback).columns[0],
        }
        files.write_text_atomic(
            training_df.sparkSession,
            f"{output}/{_FALLBACK_FILE}",
            json.dumps(fallback_metadata),
        )
        return fallback
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    model = estimator.fit(
        training_df.select(feature_vector, F.col(label).cast("double").alias("label"))
    )
    model.save(f"{output}/model")
    terms = (
        as_column(feature) * float(weight)
        for feature, weight in zip(features, model.coefficients)
    )
    score = sum(terms, F.lit(model.intercept))
    return (
        1 / (1 + F.exp(-score)) if isinstance(estimator, LogisticRegression) else score
    )


def clamp_percentage(value: Column | str) -> Column:
    """Clamp a value to the range [0, 100]."""
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), value))


def rmse(prediction: Column, actual: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((prediction - actual) ** 2))


def report_metrics(
    predictions: DataFrame, metrics: dict[str, float | None], output: str
) -> ModelResult:
    """Log a model's metrics and store them beside it, as ``metrics.json``.

    ``fallback`` is added to them: whether the model is only a rule of thumb.
    """
    metrics = {
        **metrics,
        "fallback": files.exists(
            predictions.sparkSession, f"{output}/{_FALLBACK_FILE}"
        ),
    }
    log.info("model in %s: %s", output, metrics)
    files.write_text_atomic(
        predictions.sparkSession, f"{output}/metrics.json", json.dumps(metrics)
    )
    return ModelResult(predictions, metrics)
