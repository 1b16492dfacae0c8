"""Score a feed of track readings with a table of supplied models or a single fitted model.

Readings have ``track_id``, ``measured_at``, ``release_year`` and ``features``; duplicates are
counted once. Supplied models have ``model_id``, ``base_year`` and ``weights``, and no intercept. A
reading *matches* a model if its features and the weights are non-empty, finite and of equal length.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    bool_or,
    broadcast,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyfit.functions.vectors import (
    MAX_UNROLLED_WIDTH,
    dot,
    finite_or_null,
    is_finite_vector,
)
from tallyfit.learning.model import LinearModel, rmse
from tallyfit.learning.moments import Moments
from tallyfit.operators.quantiles import approximate_percentiles
from tallyfit.session import shuffle_partitions
from tallyfit.sources.stored_table import Batch, AggregateTable

READING_KEY = ["track_id", "measured_at"]

# Broadcast join threshold for the model table. Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 64 * 2**20


class ModelTable:
    """A table of supplied models whose size is estimated once to choose the join strategy."""

    def __init__(
        self, models: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.models = models
        width = size("weights")
        self._usable = models.filter(is_finite_vector("weights")).withColumn(
            "width", width
        )
        estimated_bytes, self._spelled_width = self._usable.agg(
            zeroifnull(F.sum(width * 8 + 64)),
            zeroifnull(F.max(when(width <= MAX_UNROLLED_WIDTH, width))),
        ).first()
        self._is_small = estimated_bytes <= max_broadcast_bytes

    def score(self, readings: DataFrame) -> DataFrame:
        """Return one row per matching reading and model, with ``prediction`` and ``label``.

        Expects deduplicated readings. The prediction is the dot product of weights and features.
        The label is the release year minus the model's ``base_year``, or null for an unknown year.
        """
        readings = readings.filter(is_finite_vector("features"))
        return self._pair(readings.withColumn("width", size("features"))).select(
            "model_id",
            *READING_KEY,
            dot("weights", "features", self._spelled_width).alias("prediction"),
            (finite_or_null("release_year") - col("base_year")).alias("label"),
            "base_year",
            "features",
        )

    def _pair(self, readings: DataFrame) -> DataFrame:
        if self._is_small:
            return readings.join(broadcast(self._usable), "width")
        # Salt the join key to avoid skew, since nearly all readings have the same width.
        n_salts = shuffle_partitions(readings.sparkSession)
        salted = readings.withColumn("salt", pmod(F.hash(*READING_KEY), lit(n_salts)))
        all_salts = explode(sequence(lit(0), lit(n_salts - 1)))
        return salted.join(
            self._usable.withColumn("salt", all_salts), ["width", "salt"]
        )


def predicted_year() -> Column:
    """Convert the prediction to a calendar year by adding ``base_year``."""
    return (col("base_year") + col("prediction")).alias("predicted_year")


def measured_day() -> Column:
    """Return the UTC date of ``measured_at``."""
    return col("measured_at").cast("date").alias("measured_day")


def _has_year() -> Column:
    return finite_or_null("release_year").isNotNull()


def predictions(readings: DataFrame, models: ModelTable) -> DataFrame:
    """Deduplicate the readings and return each match with its ``prediction`` and ``label``."""
    return models.score(readings.dropDuplicates(READING_KEY)).drop(
        "base_year", "features"
    )


def _score_labelled_readings(readings: DataFrame, models: ModelTable) -> DataFrame:
    scored = models.score(readings.filter(_has_year()).dropDuplicates(READING_KEY))
    return scored.withColumn("error", col("prediction") - col("label"))


def compute_model_errors(readings: DataFrame, models: ModelTable) -> DataFrame:
    """Compute each model's labelled match count ``n`` and ``rmse`` (null if ``n`` is 0)."""
    scored = _score_labelled_readings(readings, models)
    errors = scored.groupBy("model_id").agg(count("*").alias("n"), rmse())
    return (
        models.models.select("model_id")
        .join(errors, "model_id", "left")
        .fillna({"n": 0})
    )


def gradients(readings: DataFrame, models: ModelTable) -> DataFrame:
    """Sum ``(w.x - label) * x_j`` over ``n`` labelled matches, per model and 1-based ``term`` j."""
    scored = _score_labelled_readings(readings, models)
    terms = scored.select("model_id", "error", posexplode("features"))
    return terms.groupBy("model_id", (col("pos") + 1).alias("term")).agg(
        F.sum(col("error") * col("col")).alias("gradient"), count("*").alias("n")
    )


def estimate_error_percentiles(readings: DataFrame, models: ModelTable) -> DataFrame:
    """Estimate each model's p50, p90 and p99 absolute error using a quantile sketch."""
    errors = _score_labelled_readings(readings, models).withColumn(
        "abs_error", F.abs("error")
    )
    return approximate_percentiles(errors, "model_id", "abs_error")


def compute_feature_drift(readings: DataFrame, train_moments: Moments) -> DataFrame:
    """Compute the daily mean of each feature over valid readings, and its ``shift`` from training.

    ``term`` is the 1-based feature index. ``train_moments`` covers the training label and features.
    The shift is in training standard deviations, and is null for features constant in training.
    """

    def lookup_feature_stat(stats: np.ndarray) -> Column:
        return lit(stats[1:].tolist()).cast("array<double>")[col("pos")]

    is_valid = is_finite_vector("features") & (
        size("features") == len(train_moments.mean) - 1
    )
    valid_readings = readings.filter(is_valid).dropDuplicates(READING_KEY)
    daily_stats = (
        valid_readings.select(measured_day(), posexplode("features"))
        .groupBy("measured_day", "pos")
        .agg(count("*").alias("n"), avg("col").alias("mean_value"))
    )
    delta = col("mean_value") - lookup_feature_stat(train_moments.mean)
    shift = try_divide(delta, lookup_feature_stat(train_moments.sd())).alias("shift")
    return daily_stats.select(
        "measured_day", (col("pos") + 1).alias("term"), "n", "mean_value", shift
    )


def estimate_missing_years(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the year of each track with no known release year from its latest valid reading.

    ``measured_at`` and ``predicted_year`` are null if the model accepts none of a track's readings.
    """
    is_valid = model.accepts()
    # Score first to shuffle three scalars per reading instead of the feature vector.
    scored = readings.select(
        "track_id",
        _has_year().alias("dated"),
        when(is_valid, col("measured_at")).alias("measured_at"),
        when(is_valid, model.prediction() + model.label_shift).alias("predicted_year"),
    )
    has_known_year = bool_or("dated").alias("dated")
    tracks = scored.groupBy("track_id").agg(*_latest_prediction_aggs(), has_known_year)
    return tracks.filter(~col("dated")).drop("dated")


def _latest_prediction_aggs() -> list[Column]:
    return [
        F.max("measured_at").alias("measured_at"),
        max_by("predicted_year", "measured_at").alias("predicted_year"),
    ]


def _get_latest_predictions(predicted: DataFrame) -> DataFrame:
    return predicted.groupBy("model_id", "track_id").agg(*_latest_prediction_aggs())


class CurrentPredictions:
    """Persisted year predictions per model and track, based on the latest matching reading."""

    def __init__(self, spark: SparkSession, path: str, models: ModelTable):
        self.table = AggregateTable(spark, path, _get_latest_predictions)
        self._models = models

    def load(self, readings: DataFrame, batch_id: Batch | None = None) -> None:
        """Upsert predictions by model and track, keeping the one from the latest matching reading.

        Loads are idempotent. Passing a ``batch_id`` also avoids reprocessing a loaded batch.
        """
        # Score only the latest reading per track and width, since older ones are superseded.
        reading = struct("measured_at", "release_year", "features")
        latest = (
            readings.filter(is_finite_vector("features"))
            .groupBy("track_id", size("features"))
            .agg(max_by(reading, "measured_at").alias("reading"))
            .select("track_id", "reading.*")
        )
        updates = self._models.score(latest).select(
            "model_id", *READING_KEY, predicted_year()
        )
        self.table.merge(updates, batch_id)

    def load_in_batches(self, readings: DataFrame, n_batches: int) -> None:
        """Load the readings in ``n_batches`` hash buckets, skipping completed batches on restart.

        Batch ids include a checksum of the reading keys, so a batch with new readings is reloaded.
        """
        key_hash = xxhash64(*READING_KEY)
        bucket = pmod(key_hash, lit(n_batches))
        batch_stats = readings.groupBy(bucket).agg(count("*"), bit_xor(key_hash))
        checksums = {row[0]: row[1:] for row in batch_stats.collect()}
        for batch_index in range(n_batches):
            batch_name = (
                f"{batch_index + 1} of {n_batches}: {checksums.get(batch_index)}"
            )
            self.load(readings.filter(bucket == batch_index), [batch_name])
