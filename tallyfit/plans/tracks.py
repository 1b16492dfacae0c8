"""Jobs that score ``track_readings``, mostly with the pretrained models in ``weight_sets``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfit.functions.vectors import is_finite_vector, polynomial_terms
from tallyfit.learning import scoring
from tallyfit.learning.model import RIDGE, LinearModel
from tallyfit.learning.samples import summarize_sample
from tallyfit.learning.scoring import READING_KEY, ModelTable
from tallyfit.learning.splits import TRAIN
from tallyfit.learning.study import Experiment
from tallyfit.plans.song_inputs import SONG_WIDTH, load_song_points
from tallyfit.sources.scratch import create_scratch_folder
from tallyfit.sources.stored_table import StoredTable
from tallyfit.sources.tables import read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_readings")


def _models(spark: SparkSession, data_dir: str) -> ModelTable:
    return ModelTable(read_table(spark, data_dir, "weight_sets"))


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with every compatible pretrained model.

    Features and weights must be finite and of equal length; other pairs are dropped.
    """
    return scoring.predictions(
        _load_readings(spark, data_dir), _models(spark, data_dir)
    )


def weight_set_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pretrained model's RMSE on readings with a known release year."""
    return scoring.compute_model_errors(
        _load_readings(spark, data_dir), _models(spark, data_dir)
    )


def squared_loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared-loss gradient over all readings at each pretrained model's weights.

    The gradient shows which weights need the most adjustment, and in which direction.
    """
    return scoring.gradients(_load_readings(spark, data_dir), _models(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pretrained model's p50, p90 and p99 absolute error, in years."""
    return scoring.estimate_error_percentiles(
        _load_readings(spark, data_dir), _models(spark, data_dir)
    )


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid readings and add all polynomial terms of degree one and two."""
    valid_df = _load_readings(spark, data_dir).filter(is_finite_vector("features"))
    deduped_df = valid_df.select(*READING_KEY, "features").dropDuplicates(READING_KEY)
    return deduped_df.withColumn(
        "poly_features", polynomial_terms("features", SONG_WIDTH)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's daily drift relative to the training set.

    Unlike model error, drift can be monitored without known release years.
    """
    songs = load_song_points(spark, data_dir)
    train_sample = summarize_sample(
        songs.points.filter(col("split") == TRAIN), songs.width
    )
    train_sample.require_points("the comparison")
    return scoring.compute_feature_drift(
        _load_readings(spark, data_dir), train_sample.moments
    )


def date_undated_tracks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the ridge model, then predict and store missing release years."""
    work_dir = work_dir or create_scratch_folder(spark, "dating")
    Experiment(load_song_points(spark, data_dir)).train.fit(RIDGE).save(
        spark, f"{work_dir}/model"
    )

    model = LinearModel.load(spark, f"{work_dir}/model")
    estimates = StoredTable(spark, f"{work_dir}/estimates")
    estimates.replace(
        scoring.estimate_missing_years(_load_readings(spark, data_dir), model)
    )
    return estimates.read()


def upsert_track_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Score all readings in batches and upsert the predictions into a stored table.

    Keeps the latest reading's prediction for each model and track, regardless of arrival order.
    """
    work_dir = work_dir or create_scratch_folder(spark, "predictions")
    predictions = scoring.CurrentPredictions(spark, work_dir, _models(spark, data_dir))
    predictions.load_in_batches(_load_readings(spark, data_dir), n_batches)
    return predictions.table.read()
