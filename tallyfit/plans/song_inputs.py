"""Input loaders for the song jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.learning.points import infer_width
from tallyfit.learning.splits import PointSet, StoredSplits, split_points
from tallyfit.sources.files import Location
from tallyfit.sources.tables import read_for_parsing, read_table, table_path

# Default feature count for a song or track reading. Batch loads infer the count from their first
# line instead; a stream has no well-defined first line to infer it from.
SONG_WIDTH = 12


def song_lines(
    spark: SparkSession, data_dir: str, table: str = "song_lines"
) -> tuple[DataFrame, int]:
    """Return a table's raw lines and the feature count inferred from its first numeric line."""
    return read_for_parsing(spark, data_dir, table), infer_width(
        read_table(spark, data_dir, table)
    )


def splits_path(work_dir: str) -> str:
    """Return the path of the stored splits under a job's ``work_dir``."""
    return f"{work_dir}/splits"


def load_stored_splits(spark: SparkSession, data_dir: str) -> StoredSplits | None:
    """Return the splits stored in ``data_dir``, or None if missing or ``song_lines`` exists."""
    has_song_lines = Location(spark, table_path(data_dir, "song_lines")).exists()
    if has_song_lines or not Location(spark, splits_path(data_dir)).exists():
        return None
    return StoredSplits(spark, splits_path(data_dir))


def load_song_points(
    spark: SparkSession, data_dir: str, table: str = "song_lines"
) -> PointSet:
    """Load a table's valid lines as labelled points with split assignments.

    ``data_dir`` may also be the ``work_dir`` in which an earlier job stored the splits of
    ``song_lines``, in which case parsing is skipped.
    """
    if table == "song_lines" and (stored_splits := load_stored_splits(spark, data_dir)):
        return stored_splits.point_set()
    return split_points(*song_lines(spark, data_dir, table))
