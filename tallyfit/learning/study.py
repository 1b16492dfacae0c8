"""Prepare points for modelling in one pass: shift the labels and build a sample per split."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyfit.learning.expansion import Expansion
from tallyfit.learning.model import LinearModel
from tallyfit.learning.moments import Moments, compute_grouped_moments
from tallyfit.learning.samples import Sample
from tallyfit.learning.splits import SPLITS, PointSet, shift_labels
from tallyfit.sources.scratch import materialize

# Models are solved exactly when the moment matrix fits in this much application memory.
MAX_MOMENTS_BYTES = 256 * 2**20
MAX_SUMMARIZED_TERMS = math.isqrt(MAX_MOMENTS_BYTES // 8) - 1


class Experiment:
    """A split dataset with labels shifted to start at 0, for fitting and comparing models.

    ``expansion`` should cover the terms of every candidate model; ``POLYNOMIAL`` covers all.
    ``part`` is a low-cardinality integer column that subdivides the splits, such as the fold.
    A single pass computes the minimum label and the moments of every split and part.

    With more than ``max_terms`` terms, the moments cover only the features, or only the label if
    there are still too many. The points are then materialized by split and part, because other
    models need further passes. Those fits either converge to the same minimum or fail.
    """

    def __init__(
        self,
        data: PointSet,
        expansion: Expansion = Expansion.LINEAR,
        part: Column | None = None,
        max_terms: int = MAX_SUMMARIZED_TERMS,
    ):
        self.width = data.width
        points = data.points.withColumn("part", lit(part).cast("int"))
        self._terms = expansion.terms(data.width)
        if len(self._terms) > max_terms:
            self._terms = (
                Expansion.LINEAR.terms(data.width) if data.width <= max_terms else []
            )
            points = materialize(points, "points", "split", "part")

        grouped_moments = compute_grouped_moments(
            points, self._terms, ["split", "part"]
        )
        self.label_shift = min(
            (float(moments.low[0]) for moments in grouped_moments.values()), default=0.0
        )
        self._cells = {
            key: moments.shift_label(self.label_shift)
            for key, moments in grouped_moments.items()
        }
        self._points = shift_labels(points, self.label_shift)

        self._whole_splits = {split: self._sample(split) for split in SPLITS}
        self.train, self.validation, self.test = self._whole_splits.values()

    def points(self, split: str | None = None) -> DataFrame:
        """Return the points of one or all splits, with the shifted ``label`` and ``raw_label``."""
        return self._points.filter(col("split") == split) if split else self._points

    def predictions(self, model: LinearModel, split: str) -> DataFrame:
        """Return the ``line_id``, ``label`` and ``prediction`` of every point in a split."""
        return model.transform(self.points(split)).select(
            "line_id", "label", "prediction"
        )

    def sample(self, split: str, parts: Collection[int] | None = None) -> Sample:
        """Return the sample for a split, optionally restricted to the given parts."""
        return (
            self._whole_splits[split] if parts is None else self._sample(split, parts)
        )

    def _sample(self, split: str, parts: Collection[int] | None = None) -> Sample:
        moments = Moments.empty(len(self._terms))
        for (group_split, part), group_moments in self._cells.items():
            if group_split == split and (parts is None or part in parts):
                moments += group_moments
        points = self.points(split)
        if parts is not None:
            points = points.filter(col("part").isin(list(parts)))
        return Sample(moments, self._terms, self.width, self.label_shift, points)
