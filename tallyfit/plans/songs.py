"""Jobs that load, split and profile the songs in ``song_lines`` and ``wide_song_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from tallyfit.functions.vectors import ordered_products
from tallyfit.learning import diagnostics, points, splits
from tallyfit.operators.ranking import count_by, top_k
from tallyfit.plans.song_inputs import (
    load_stored_splits,
    song_lines,
    load_song_points,
    splits_path,
)
from tallyfit.sources.scratch import create_scratch_folder
from tallyfit.sources.tables import read_table, create_local_dataframe


def ingest_song_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store valid songs as labelled points, quarantine invalid lines, and return both.

    Invalid lines are rejected individually and keep their raw text so the source can be fixed.
    """
    work_dir = work_dir or create_scratch_folder(spark, "songs")
    valid_df, quarantined_df = points.load_points(
        *song_lines(spark, data_dir), f"{work_dir}/songs"
    )
    combined_df = valid_df.unionByName(quarantined_df, allowMissingColumns=True)
    return combined_df.select("line_id", "label", "features", "problem")


def ingest_song_points_strict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load only song files with no invalid lines, and report which files were accepted.

    Use this when a single invalid line makes the whole file unreliable.
    """
    work_dir = work_dir or create_scratch_folder(spark, "clean-songs")
    return points.load_valid_point_files(
        *song_lines(spark, data_dir), "song_file", work_dir
    )


def ingest_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid songs as labelled points without storing them."""
    return load_song_points(spark, data_dir).points.select(
        "line_id", "label", "features"
    )


def prepare_song_splits(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the songs by split for downstream jobs and return them with years starting at 0.

    Pass ``work_dir`` as a model job's ``data_dir`` to skip re-parsing.
    """
    work_dir = work_dir or create_scratch_folder(spark, "splits")
    stored_splits = splits.StoredSplits.write(
        *song_lines(spark, data_dir), splits_path(work_dir)
    )
    return stored_splits.shifted_points().select(
        "line_id", "label", "features", "split", "fold"
    )


def persist_dataset(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the parsed splits for reuse, then read them back and count the rows per split."""
    work_dir = work_dir or create_scratch_folder(spark, "splits")
    prepare_song_splits(spark, data_dir, work_dir)
    return count_by(load_song_points(spark, work_dir).points, "split")


def shift_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the earliest year from every song's label."""
    return splits.shift_labels(ingest_labeled_points(spark, data_dir)).drop("raw_label")


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split and fold assigned to each song."""
    return load_song_points(spark, data_dir).points.select("line_id", "split", "fold")


def song_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the row count, feature count, label range, split sizes and mean training label.

    Use this as a sanity check before training on new data.
    """
    lines_df, width = song_lines(spark, data_dir)
    return splits.audit_splits(splits.split_lines(lines_df, width), width)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all song lines, including invalid ones."""
    return read_table(spark, data_dir, "song_lines").agg(count("*").alias("n_lines"))


def label_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum label, before and after shifting."""
    summary_df = song_data_summary(spark, data_dir)
    return summary_df.select("min_year", "max_year", "min_label", "max_label")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split sizes and whether they add up to the total number of songs."""
    summary_df = song_data_summary(spark, data_dir)
    return summary_df.select(
        "n_train", "n_validation", "n_test", "n_points", "counts_add_up"
    )


def mean_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean shifted label of the training split."""
    return song_data_summary(spark, data_dir).select("train_mean")


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw lines."""
    lines_df = read_table(spark, data_dir, "song_lines")
    return top_k(lines_df, 5, "line_id").select("rank", "line_id", "line")


def preview_song_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw lines with their parsed points."""
    lines_df = read_table(spark, data_dir, "song_lines")
    return points.preview_points(lines_df, points.infer_width(lines_df))


def first_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid song and its feature count."""
    if stored_splits := load_stored_splits(spark, data_dir):
        songs_df = stored_splits.point_set().points.select(
            "line_id", "label", "features"
        )
        first_song_df = songs_df.orderBy("line_id").limit(1)
    else:
        line = points.find_first_numeric_line(read_table(spark, data_dir, "song_lines"))
        rows = [(line.line_id, line["values"][0], line["values"][1:])] if line else []
        first_song_df = create_local_dataframe(
            spark, rows, "line_id bigint, label double, features array<double>"
        )
    return first_song_df.withColumn("n_features", size("features"))


def sample_points(
    spark: SparkSession, data_dir: str, n: int = 4, width: int = 3
) -> DataFrame:
    """Return the first ``n`` training songs truncated to ``width`` features, for prototyping."""
    shifted_df = splits.shift_labels(load_song_points(spark, data_dir).points)
    sample_df = top_k(shifted_df.filter(col("split") == splits.TRAIN), n, "line_id")
    return sample_df.select(
        "rank", "line_id", "label", F.slice("features", 1, width).alias("features")
    )


def preview_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shifted labels of the first fifty test songs."""
    shifted_df = splits.shift_labels(load_song_points(spark, data_dir).points)
    preview_df = top_k(shifted_df.filter(col("split") == splits.TEST), 50, "line_id")
    return preview_df.select("rank", "line_id", "label")


def quadratic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each song's features with all their ordered pairwise products.

    The products are the input for modelling feature interactions.
    """
    point_set = load_song_points(spark, data_dir)
    products = ordered_products("features", point_set.width).alias("features")
    return splits.shift_labels(point_set.points).select(
        "line_id", "split", "label", products
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, mean, spread and correlation with the label, per split.

    Uneven feature scales can explain gradient descent divergence, and distribution differences
    between splits can explain unexpected scores.
    """
    return diagnostics.profile_features(load_song_points(spark, data_dir).points)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation of the ``wide_song_lines`` features and label.

    Highly correlated features make individual weights unreliable; one of them can be dropped.
    """
    point_set = load_song_points(spark, data_dir, "wide_song_lines")
    return diagnostics.compute_correlations(point_set.points, point_set.width)
