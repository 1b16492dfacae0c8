"""Adapters from points and models to ``pyspark.ml`` vectors, pipelines and cross-validators."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    Interaction,
    PolynomialExpansion,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame

from tallyfit.learning.expansion import Expansion
from tallyfit.learning.model import Regression

# Tighter than Spark's default, which stops early on correlated terms with very different scales.
TOLERANCE = 1e-12


def to_ml_frame(points: DataFrame) -> DataFrame:
    """Convert the ``features`` column from arrays to Spark ML vectors."""
    return points.withColumn("features", array_to_vector("features"))


def _build_regressor(regression: Regression, features_col: str) -> LinearRegression:
    return LinearRegression(
        featuresCol=features_col,
        regParam=regression.penalty,
        elasticNetParam=regression.l1_ratio,
        maxIter=regression.max_iterations,
        tol=TOLERANCE,
    )


def build_polynomial_expansion() -> PolynomialExpansion:
    """Build the stage that expands ``features`` into degree-one and degree-two ``terms``."""
    return PolynomialExpansion(degree=2, inputCol="features", outputCol="terms")


def build_pipeline(regression: Regression, width: int) -> Pipeline:
    """Build a pipeline that expands ``width`` features and fits the regression."""
    if regression.expansion is Expansion.LINEAR:
        return Pipeline(stages=[_build_regressor(regression, "features")])
    if regression.expansion is Expansion.POLYNOMIAL:
        return Pipeline(
            stages=[build_polynomial_expansion(), _build_regressor(regression, "terms")]
        )
    # Interaction needs two distinct columns with ML attribute metadata, which VectorAssembler adds.
    size_hint = VectorSizeHint(
        inputCol="features", size=width, handleInvalid="optimistic"
    )
    factor_cols = ["left_factors", "right_factors"]
    assemblers = [
        VectorAssembler(inputCols=["features"], outputCol=col) for col in factor_cols
    ]
    interaction = Interaction(inputCols=factor_cols, outputCol="terms")
    return Pipeline(
        stages=[
            size_hint,
            *assemblers,
            interaction,
            _build_regressor(regression, "terms"),
        ]
    )


def build_cross_validator(
    pipeline: Pipeline, penalties: Sequence[float], n_folds: int
) -> CrossValidator:
    """Build a grid search over ``penalties`` for a pipeline from :func:`build_pipeline`.

    Fold assignments come from the ``fold`` column.
    """
    return CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(pipeline.getStages()[-1].regParam, penalties)
        .build(),
        evaluator=RegressionEvaluator(metricName="rmse"),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=len(penalties),
    )
