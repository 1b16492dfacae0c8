"""Fitting and evaluation by scanning the data, for models with too many terms to use moments."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    avg,
    col,
    covar_pop,
    posexplode,
    stddev_pop,
)

from tallyfit.learning import spark_ml
from tallyfit.learning.expansion import Expansion, merge_symmetric_weights
from tallyfit.learning.model import LinearModel, Regression, rmse


def fit(
    points: DataFrame, width: int, regression: Regression
) -> tuple[np.ndarray, float]:
    """Fit with Spark ML and return the weights (one per distinct term) and the intercept."""
    ml_df = spark_ml.to_ml_frame(points.select("label", "features"))
    ml_model = spark_ml.build_pipeline(regression, width).fit(ml_df).stages[-1]
    weights = ml_model.coefficients.toArray()
    if regression.expansion is Expansion.PRODUCTS:
        weights = merge_symmetric_weights(weights.reshape(width, width))
    return weights, ml_model.intercept


def error(points: DataFrame, model: LinearModel) -> float:
    """Compute the model's root mean squared error."""
    return model.transform(points).agg(rmse()).first().rmse


def compute_gradient_and_error(
    points: DataFrame, model: LinearModel
) -> tuple[np.ndarray, float]:
    """Compute the gradient (the mean of ``(prediction - label) * x``) and RMSE in one pass."""
    exploded = model.transform(points).select(
        "prediction", "label", posexplode("features")
    )
    gradient = avg((col("prediction") - col("label")) * col("col")).alias("slope")
    feature_stats = sorted(exploded.groupBy("pos").agg(gradient, rmse()).collect())
    return np.array([row.slope for row in feature_stats]), feature_stats[0].rmse


def compute_error_covariances(points: DataFrame, model: LinearModel) -> np.ndarray:
    """Compute the covariance between the model's residual and each of its terms."""
    terms = posexplode(model.expansion.column("features"))
    residual = (col("prediction") - col("label")).alias("error")
    exploded = model.transform(points).select(residual, terms)
    term_stats = exploded.groupBy("pos").agg(covar_pop("error", "col"))
    return np.array([covariance for _, covariance in sorted(term_stats.collect())])


def compute_stddevs(points: DataFrame, expansion: Expansion) -> np.ndarray:
    """Compute the population standard deviations of the label and each expanded term."""
    values = array_prepend(expansion.column("features"), col("label"))
    term_stats = points.select(posexplode(values)).groupBy("pos").agg(stddev_pop("col"))
    return np.array([sd for _, sd in sorted(term_stats.collect())])
