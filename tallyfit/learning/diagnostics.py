"""Dataset profiling and model error analysis."""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    col,
    count,
    covar_pop,
    floor,
    posexplode,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tallyfit.errors import NoDataError
from tallyfit.learning.expansion import Expansion
from tallyfit.learning.model import LinearModel, rmse
from tallyfit.learning.moments import (
    merge_partial_moments,
    compute_partial_moments_by_band,
)
from tallyfit.learning.splits import SPLITS, TEST, TRAIN
from tallyfit.learning.study import Experiment
from tallyfit.operators.joins import broadcast_if_small
from tallyfit.sources.scratch import materialize


class Baseline(NamedTuple):
    """The mean training label minus the global minimum label, with row count and RMSE per split."""

    label_shift: float
    prediction: float
    errors: list[tuple[str, int, float | None]]


def compute_mean_baseline(points: DataFrame) -> Baseline:
    """Compute the mean-label baseline in a single aggregation, without reading the features."""
    label = col("label")
    agg_exprs = [count("*"), F.min(label), avg(label), var_pop(label)]
    stats_df = (
        points.groupBy("split")
        .agg(*agg_exprs)
        .toDF("split", "n", "low", "mean", "variance")
    )
    stats_by_split = {row.split: row for row in stats_df.collect()}
    if TRAIN not in stats_by_split:
        raise NoDataError("there are no points for the baseline")
    shift = min(row.low for row in stats_by_split.values())
    mean = stats_by_split[TRAIN].mean
    errors = {
        split: (row.n, math.hypot(math.sqrt(row.variance), row.mean - mean))
        for split, row in stats_by_split.items()
    }
    return Baseline(
        shift, mean - shift, [(s, *errors.get(s, (0, None))) for s in SPLITS]
    )


def profile_features(points: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, stddev and label correlation per ``split`` and ``term``.

    Term 0 is the label, shifted so that its minimum across all splits is 0. Term j is feature j.
    """
    terms = posexplode(array_prepend("features", col("label"))).alias("term", "value")
    both_vary = (F.max("value") > F.min("value")) & (F.max("label") > F.min("label"))
    stddev_product = stddev_pop("value") * stddev_pop("label")
    correlation = when(
        both_vary, try_divide(covar_pop("value", "label"), stddev_product)
    )
    profile_df = (
        points.select("split", "label", terms)
        .groupBy("split", "term")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("sd"),
            correlation.alias("label_corr"),
        )
    )
    # Shift after aggregating to avoid an extra scan for the minimum label.
    global_min = F.min("min_value").over(Window.partitionBy("term"))
    shift = when(col("term") == 0, global_min).otherwise(0)
    cols_to_shift = ("min_value", "max_value", "mean_value")
    return profile_df.withColumns({name: col(name) - shift for name in cols_to_shift})


def compute_correlations(points: DataFrame, width: int) -> DataFrame:
    """Compute the population covariance and Pearson correlation of each pair of terms.

    Term 0 is the label. The correlation is null if either term is constant. The matrix is computed
    in row bands on the executors, so it scales to any number of features.
    """

    def compute_upper_triangle(partials: pa.Table) -> pa.Table:
        (band,) = merge_partial_moments(partials.to_batches()).values()
        row, b = np.triu_indices(len(band.scatter), band.first_row, len(band.mean))
        a = row + band.first_row
        varies = band.high > band.low
        covariance = np.where(varies[a] & varies[b], band.scatter[row, b] / band.n, 0.0)
        return pa.table(
            {"term_a": np.int32(a), "term_b": np.int32(b), "covariance": covariance}
        )

    partials_df = reduce(
        DataFrame.union,
        compute_partial_moments_by_band(points, Expansion.LINEAR.terms(width)),
    )
    schema = "term_a int, term_b int, covariance double"
    covariance_df = materialize(
        partials_df.groupBy("first_row").applyInArrow(compute_upper_triangle, schema),
        "cells",
    )
    stddev_df = broadcast_if_small(
        covariance_df.filter("term_a = term_b").select("term_a", sqrt("covariance"))
    )
    correlation = try_divide(try_divide("covariance", "sd_a"), "sd_b")
    return (
        covariance_df.filter("term_a < term_b")
        .join(stddev_df.toDF("term_a", "sd_a"), "term_a")
        .join(stddev_df.toDF("term_b", "sd_b"), "term_b")
        .select("term_a", "term_b", "covariance", correlation.alias("correlation"))
    )


def compute_errors_by_group(
    points: DataFrame, group_col: Column, model: LinearModel, baseline: LinearModel
) -> DataFrame:
    """Compute the row count, model bias, model RMSE and baseline RMSE for each group."""
    baseline_error = baseline.intercept - col("label")
    return (
        model.transform(points)
        .groupBy(group_col)
        .agg(
            count("*").alias("n"),
            avg(col("prediction") - col("label")).alias("bias"),
            rmse(),
            sqrt(avg(baseline_error * baseline_error)).alias("baseline_rmse"),
        )
    )


def compute_errors_by_decade(experiment: Experiment, model: LinearModel) -> DataFrame:
    """Run :func:`compute_errors_by_group` on the test split by decade; raw labels must be years."""
    decade = (floor(col("raw_label") / 10) * 10).alias("decade")
    return compute_errors_by_group(
        experiment.points(TEST), decade, model, experiment.train.baseline()
    )
