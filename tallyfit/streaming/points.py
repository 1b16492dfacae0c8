"""Streaming jobs over CSV lines of labelled points with a known feature count (``width``)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallyfit.learning.descent import ALPHA, check_finite_loss, take_step
from tallyfit.learning.expansion import Expansion
from tallyfit.learning.model import RIDGE, LinearModel, Regression
from tallyfit.learning.moments import Moments, compute_total_moments
from tallyfit.learning.points import is_valid, parse_points
from tallyfit.learning.samples import Sample
from tallyfit.learning.splits import shift_labels
from tallyfit.sources.journal import Journal
from tallyfit.sources.stored_table import StoredTable
from tallyfit.sources.tables import create_local_dataframe
from tallyfit.streaming.job import BatchAccessMode, MicroBatchJob


class PointIngest(MicroBatchJob):
    """Appends valid points to ``points`` and invalid lines, with the reason, to ``quarantine``."""

    batch_use = BatchAccessMode.CACHED

    def __init__(self, spark: SparkSession, path: str, width: int):
        super().__init__(spark, path)
        self.points = StoredTable(spark, f"{path}/points")
        self.quarantine = StoredTable(spark, f"{path}/quarantine")
        self._width = width

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_points(stream.select("line_id", "line"), self._width)
        return parsed.withColumn("line", when(~is_valid(), col("line")))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.points.append(batch.filter(is_valid()).drop("line", "problem"), batch_id)
        self.quarantine.append(
            batch.filter(~is_valid()).drop("label", "features"), batch_id
        )

    def result(self) -> DataFrame:
        """Return the union of valid and quarantined records, one row per input line."""
        quarantined = self.quarantine.read().drop("line")
        return self.points.read().unionByName(quarantined, allowMissingColumns=True)


class _Learner(MicroBatchJob):
    """Publishes a model to ``model_path`` after each batch, for use with ``LinearModel.load``.

    The model, its training state and the batch ID are saved in a single journal entry.
    """

    def __init__(self, spark: SparkSession, path: str, width: int):
        super().__init__(spark, path)
        self.model_path = f"{path}/model"
        self._journal = Journal(spark, self.model_path)
        self._width = width

    def prepare(self, stream: DataFrame) -> DataFrame:
        points = parse_points(stream, self._width).filter(is_valid())
        return points.select("line_id", "label", "features")

    def _has_learnt(self, batch_id: int) -> bool:
        return batch_id <= self._journal.state.get("batch", -1)


class LiveRegression(_Learner):
    """Fits a regression from accumulated moments, equivalent to refitting on all points so far."""

    batch_use = BatchAccessMode.DIRECT

    def __init__(
        self, spark: SparkSession, path: str, width: int, regression: Regression = RIDGE
    ):
        super().__init__(spark, path, width)
        self._regression = regression

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._has_learnt(batch_id):
            return
        terms = self._regression.expansion.terms(self._width)
        moments = compute_total_moments(batch, terms)
        if self._journal.state:
            moments += Moments.from_dict(self._journal.state["moments"])
        if moments.n:
            model = Sample(moments, terms, self._width).fit(self._regression)
            new_state = {
                "batch": batch_id,
                "moments": moments.to_dict(),
                "model": model.to_dict(),
            }
            self._journal.record(new_state)

    def result(self) -> DataFrame:
        """Return the published intercept (``term`` 0), weights and number of training points."""
        state, rows = self._journal.state, []
        if state:
            weights = LinearModel.load(self.spark, self.model_path).numbered_weights()
            rows = [(term, weight, state["moments"]["n"]) for term, weight in weights]
        return create_local_dataframe(
            self.spark, rows, "term int, weight double, n_points bigint"
        )


class OnlineDescent(_Learner):
    """Scores each batch with the current weights, then takes one gradient descent step on it.

    All stored ``predictions`` are therefore out-of-sample. Labels are shifted by the minimum
    label of the first batch, since the minimum over the whole stream is unknown.
    """

    batch_use = BatchAccessMode.CACHED

    def __init__(
        self, spark: SparkSession, path: str, width: int, alpha: float = ALPHA
    ):
        super().__init__(spark, path, width)
        self.predictions = StoredTable(spark, f"{path}/predictions")
        self._alpha = alpha

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self._has_learnt(batch_id):
            return
        terms = Expansion.LINEAR.terms(self._width)
        moments = compute_total_moments(batch, terms)
        if not moments.n:
            return
        state = self._journal.state
        step = state.get("step", 0) + 1
        label_shift = state["model"]["label_shift"] if state else float(moments.low[0])
        weights = (
            np.array(state["model"]["weights"]) if state else np.zeros(self._width)
        )

        sample = Sample(
            moments.shift_label(label_shift), terms, self._width, label_shift
        )
        gradient, rmse_before = sample.gradient_and_rmse(weights)
        model = sample.model(take_step(weights, gradient, step, self._alpha))
        rmse_after = sample.rmse(model)
        check_finite_loss(rmse_after, step, self._alpha)

        scored = sample.model(weights).transform(shift_labels(batch, label_shift))
        self.predictions.append(
            scored.select(lit(step).alias("step"), "line_id", "label", "prediction"),
            batch_id,
        )
        metrics = {
            "n_points": sample.n,
            "rmse_before": rmse_before,
            "rmse_after": rmse_after,
        }
        self._journal.record(
            {"batch": batch_id, "step": step, "model": model.to_dict()} | metrics
        )

    def result(self) -> DataFrame:
        """Return each step's batch size, RMSE before and after the update, and new weights."""
        schema = (
            "step int, n_points bigint, rmse_before double, rmse_after double,"
            " model struct<label_shift: double, weights: array<double>>"
        )
        return self._journal.history(schema).select("*", "model.*").drop("model")
