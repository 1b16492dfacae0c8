"""Reproducible train, validation and test splits, and folds within the training set.

A line's split depends only on a hash of its text. The assignment is stable across repartitioning
and task retries, and duplicate lines can never leak across splits.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when
from pyspark.sql.types import StructType

from tallyfit.errors import StoredStateError
from tallyfit.functions.hashing import HASH_RANGE, seeded_hash
from tallyfit.learning.points import is_valid, parse_points
from tallyfit.sources.journal import Journal
from tallyfit.sources.scratch import write_table
from tallyfit.sources.text_files import assign_line_numbers, compute_split_offsets

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class SplitRule:
    """The seed, hash fraction thresholds and fold count used to assign lines to splits."""

    seed: int = 42
    train_below: float = 0.8
    validation_below: float = 0.9
    n_folds: int = 3

    def assign(self, lines: DataFrame) -> DataFrame:
        """Add each ``line``'s hash as ``draw``, its ``split`` and, for train rows, its ``fold``."""
        line = col("line")
        split = (
            when(hash_fraction() < self.train_below, TRAIN)
            .when(hash_fraction() < self.validation_below, VALIDATION)
            .otherwise(TEST)
        )
        fold = (seeded_hash(line, f"fold:{self.seed}") % self.n_folds).cast("int")
        return (
            lines.withColumn("draw", seeded_hash(line, self.seed))
            .withColumn("split", split)
            .withColumn("fold", when(col("split") == TRAIN, fold))
        )


@dataclass(frozen=True)
class PointSet:
    """Valid points with ``line_id``, ``label``, ``width`` ``features`` and the split columns."""

    points: DataFrame
    width: int


def hash_fraction() -> Column:
    """Return the ``draw`` hash scaled to [0, 1)."""
    return col("draw") / HASH_RANGE


def split_lines(
    lines: DataFrame, width: int, rule: SplitRule = SplitRule()
) -> DataFrame:
    """Parse all lines and add the split columns, keeping invalid lines."""
    return parse_points(rule.assign(lines), width)


def split_points(
    lines: DataFrame, width: int, rule: SplitRule = SplitRule()
) -> PointSet:
    """Return the valid lines as split points. Filtering on a split parses only its lines."""
    valid_df = split_lines(lines, width, rule).filter(is_valid())
    return PointSet(valid_df.drop("line", "problem"), width)


def shift_labels(points: DataFrame, shift: float | None = None) -> DataFrame:
    """Subtract ``shift`` (default: the minimum label), keeping the original as ``raw_label``."""
    offset = points.agg(F.min("label")).scalar() if shift is None else lit(shift)
    label = col("label")
    return points.withColumn("raw_label", label).withColumn("label", label - offset)


def audit_splits(parsed_df: DataFrame, width: int) -> DataFrame:
    """Summarize :func:`split_lines` output in one row: counts, width, label range, split sizes."""
    label = col("label")
    sizes = {split: count_if(is_valid() & (col("split") == split)) for split in SPLITS}
    return parsed_df.agg(
        count("*").alias("n_lines"),
        count(label).alias("n_points"),
        when(count(label) > 0, width).alias("n_features"),
        F.min(label).alias("min_year"),
        F.max(label).alias("max_year"),
        (F.min(label) - F.min(label)).alias("min_label"),
        (F.max(label) - F.min(label)).alias("max_label"),
        *(size.alias(f"n_{split}") for split, size in sizes.items()),
        (sum(sizes.values()) == count(label)).alias("counts_add_up"),
        (avg(when(col("split") == TRAIN, label)) - F.min(label)).alias("train_mean"),
    )


class StoredSplits:
    """Parsed points stored partitioned by split, so that later jobs needn't parse the text again.

    Invalid lines go to a quarantine partition, with their text and rejection reason.
    """

    QUARANTINE = "quarantine"

    def __init__(self, spark: SparkSession, path: str):
        """Open the splits that :meth:`write` stored at ``path``."""
        metadata = Journal(spark, f"{path}/journal").state
        if not metadata:
            raise StoredStateError(f"no complete splits at {path}")
        self.summary = metadata["summary"]
        schema = StructType.fromJson(metadata["schema"])
        self._lines = spark.read.schema(schema).parquet(f"{path}/lines")
        if "line_id" not in schema.names:
            self._lines = assign_line_numbers(
                self._lines, spark.read.parquet(f"{path}/offsets")
            )

    @classmethod
    def write(
        cls, lines: DataFrame, width: int, path: str, rule: SplitRule = SplitRule()
    ) -> "StoredSplits":
        """Parse, split and write lines in one pass, and check that split sizes sum to the total.

        Lines without a ``line_id`` must come from ``scan_lines``. They are numbered on read.
        """
        parsed_df = split_lines(lines, width, rule).withColumns(
            {
                "line": when(~is_valid(), col("line")),
                "split": when(is_valid(), col("split")).otherwise(cls.QUARANTINE),
            }
        )
        stored_df = write_table(parsed_df, f"{path}/lines", "split")
        if "line_id" not in stored_df.columns:
            compute_split_offsets(stored_df).write.parquet(f"{path}/offsets")
        summary = audit_splits(stored_df, width).first().asDict()
        if not summary["counts_add_up"]:
            raise StoredStateError(
                f"the split sizes don't add up to the point count: {summary}"
            )
        metadata = {"summary": summary, "schema": stored_df.schema.jsonValue()}
        Journal(lines.sparkSession, f"{path}/journal").record(metadata)
        return cls(lines.sparkSession, path)

    def point_set(self) -> PointSet:
        points = self._lines.filter(col("split") != self.QUARANTINE).drop(
            "line", "problem"
        )
        return PointSet(points, self.summary["n_features"] or 0)

    def shifted_points(self) -> DataFrame:
        """Return the points with their labels shifted to start at 0."""
        return shift_labels(self.point_set().points, self.summary["min_year"])

    def quarantine(self) -> DataFrame:
        invalid_df = self._lines.filter(col("split") == self.QUARANTINE)
        return invalid_df.drop("draw", "split", "fold", "label", "features")
