"""Jobs that run the song models through ``pyspark.ml``, for compatibility with Spark ML tooling."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyfit.learning import spark_ml
from tallyfit.learning.model import RIDGE, rmse
from tallyfit.learning.splits import TEST, TRAIN, SplitRule, StoredSplits
from tallyfit.learning.tuning import RIDGE_PENALTIES
from tallyfit.plans.song_inputs import load_stored_splits, song_lines
from tallyfit.sources.scratch import create_scratch_folder
from tallyfit.sources.tables import create_local_dataframe


def _vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    stored_splits = load_stored_splits(spark, data_dir)
    if not stored_splits:
        stored_splits = StoredSplits.write(
            *song_lines(spark, data_dir), create_scratch_folder(spark, "splits")
        )
    return (
        spark_ml.to_ml_frame(stored_splits.shifted_points()),
        stored_splits.point_set().width,
    )


def _filter_train_split(songs_df: DataFrame) -> DataFrame:
    return songs_df.filter(col("split") == TRAIN)


def to_ml_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimator input, with feature vectors converted to arrays."""
    songs_df, _ = _vectors(spark, data_dir)
    return songs_df.select(
        "line_id", "split", "label", vector_to_array("features").alias("features")
    )


def model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Spark ML ridge estimator on the training split and score every song."""
    songs_df, n_features = _vectors(spark, data_dir)
    predictions_df = (
        spark_ml.build_pipeline(RIDGE, n_features)
        .fit(_filter_train_split(songs_df))
        .transform(songs_df)
    )
    return predictions_df.select("line_id", "split", "label", "prediction")


def expanded_ridge_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of a ridge pipeline with a degree-2 polynomial expansion stage.

    The ridge stage is fitted on the original features, not the expanded ones.
    """
    songs_df, n_features = _vectors(spark, data_dir)
    pipeline = Pipeline(
        stages=[
            spark_ml.build_polynomial_expansion(),
            spark_ml.build_pipeline(RIDGE, n_features),
        ]
    )
    predictions_df = pipeline.fit(_filter_train_split(songs_df)).transform(
        songs_df.filter(col("split") == TEST)
    )
    return predictions_df.agg(count("*").alias("n"), rmse())


def cross_validator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ridge penalty's mean RMSE across folds with Spark ML's cross-validator."""
    songs_df, n_features = _vectors(spark, data_dir)
    ridge_pipeline = spark_ml.build_pipeline(RIDGE, n_features)
    cross_validator = spark_ml.build_cross_validator(
        ridge_pipeline, RIDGE_PENALTIES, SplitRule.n_folds
    )
    scores = cross_validator.fit(_filter_train_split(songs_df)).avgMetrics
    return create_local_dataframe(
        spark, zip(RIDGE_PENALTIES, scores), "penalty double, cv_rmse double"
    )
