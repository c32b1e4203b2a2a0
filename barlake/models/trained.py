"""Shared utilities for model training and scoring."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.sources.tables import write_table

logger = logging.getLogger("barlake.models")


class TrainingResult(NamedTuple):
    """The ``scored`` rows and a small ``report`` that is also saved alongside the model."""

    scored: DataFrame
    report: DataFrame


def save_report(scored: DataFrame, report: DataFrame, model_dir: str) -> TrainingResult:
    """Write a small report to the model directory and log it."""
    saved_report = write_table(report, f"{model_dir}/report")
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Model in %s: %s",
            model_dir,
            [row.asDict() for row in saved_report.collect()],
        )
    return TrainingResult(scored, saved_report)


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    """Express a fitted model's linear predictor as column arithmetic, avoiding a vector per row."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        F.col(name) * weight for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
