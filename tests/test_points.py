"""Tests for loading and splitting labeled points. The malformed CSV lines are synthetic."""

import hashlib

import pytest
from pyspark.ml.functions import vector_to_array

from tallyfit.errors import MalformedLineError, StoredStateError
from tallyfit.functions import vectors
from tallyfit.learning import points, spark_ml
from tallyfit.learning.splits import SplitRule, StoredSplits, split_points
from tallyfit.sources.tables import create_local_dataframe
from tests.support import assert_rows, make_lines_df

VALID = {
    "2001,1,2": (2001.0, [1.0, 2.0]),
    "2001.0,1.,.5,,": (2001.0, [1.0, 0.5]),
    " +2.001E3\t,\x0b-1e-1 ,1e-999\r": (2001.0, [-0.1, 0.0]),
}
MALFORMED = [
    *[
        "",
        ",",
        "2001",
        "2001,",
        "year,a,b",
        "2001,,2",
        ",1,2",
        "2001,1,2, ",
        "2001;1;2",
    ],
    *(
        f"2001,{field},2"
        for field in ["NaN", "-Infinity", "inf", "1e999", "1f", "1d", "0x1p3"]
    ),
    *(
        f"2001,{field},2"
        for field in [".", "-", "1e", "1 2", "1.2.3", "1/2", "+-1", '"1"', "−1"]
    ),
    *(f"2001,{field},2" for field in ["١", "\xa01", "\x001", "9" * 400]),
]
WRONG_WIDTH = ["2001,1", "2001,1,2,3", "2001" + ", 1e0" * 20_000]


def test_parse_points_validates_numeric_format_and_feature_count(spark):
    lines_df = make_lines_df(spark, [*MALFORMED, *VALID, *WRONG_WIDTH])
    expected = [
        *((line, *point, None) for line, point in VALID.items()),
        *((line, None, None, "malformed") for line in MALFORMED),
        *((line, None, None, "wrong_width") for line in WRONG_WIDTH),
    ]
    parsed_df = points.parse_points(lines_df, points.infer_width(lines_df))
    assert_rows(parsed_df.select("line", "label", "features", "problem"), expected)


def test_infer_width_skips_all_leading_malformed_lines(spark):
    malformed = ["year,a"] * (2 * points.HEAD_ID_LIMIT)
    assert (
        points.infer_width(make_lines_df(spark, [*malformed, "1,2,3,4", "1,2", "1,2"]))
        == 3
    )
    assert points.infer_width(make_lines_df(spark, malformed)) == 0


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines_df = make_lines_df(spark, ["1,2", "n/a", "1,2,3"])
    valid_df, quarantine_df = points.load_points(lines_df, 1, str(tmp_path / "songs"))
    assert_rows(valid_df, [(1, "only", 1.0, [2.0])])
    assert_rows(
        quarantine_df,
        [(2, "only", "n/a", "malformed"), (3, "only", "1,2,3", "wrong_width")],
    )


def test_strict_parsing_reports_first_malformed_line(spark):
    with pytest.raises(MalformedLineError, match="line 2 .*1,NaN"):
        points.parse_points_strictly(make_lines_df(spark, ["1,2", "1,NaN", ""]), 1)
    assert (
        points.parse_points_strictly(make_lines_df(spark, ["1,2", "1,2,"]), 1).count()
        == 2
    )


def test_split_assignment_depends_only_on_line_text_and_rule(spark):
    def hash_text(text):
        return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)

    def assign_split_and_fold(line):
        fraction = hash_text(f"7:{line}") / 2**32
        if fraction < 0.5:
            return "train", hash_text(f"fold:7:{line}") % 5
        return ("validation" if fraction < 0.75 else "test"), None

    lines = [f"{1950 + i % 60},{i % 170}" for i in range(600)]
    rule = SplitRule(seed=7, train_below=0.5, validation_below=0.75, n_folds=5)
    split_df = split_points(make_lines_df(spark, lines).repartition(7), 1, rule).points
    expected = [
        (i, *assign_split_and_fold(line)) for i, line in enumerate(lines, start=1)
    ]
    assert_rows(split_df.select("line_id", "split", "fold"), expected)


def test_stored_splits_can_be_reloaded(spark, tmp_path):
    with pytest.raises(StoredStateError):
        StoredSplits(spark, str(tmp_path))
    StoredSplits.write(
        make_lines_df(spark, ["2001,1", "oops", "2007,4"]), 1, str(tmp_path)
    )
    stored_splits = StoredSplits(spark, str(tmp_path))
    assert stored_splits.point_set().width == 1
    assert_rows(
        stored_splits.shifted_points().select("line_id", "label"), [(1, 0.0), (3, 6.0)]
    )
    assert_rows(stored_splits.quarantine(), [(2, "only", "oops", "malformed")])


@pytest.mark.parametrize("usual_width", [0, 2, 3, 99])
def test_unrolled_and_looped_feature_expansions_match(spark, usual_width):
    features_df = create_local_dataframe(
        spark, [([2.0, 3.0, 5.0],)], "features array<double>"
    )
    expected_terms = [2, 4, 3, 6, 9, 5, 10, 15, 25]
    result_df = features_df.select(
        vectors.ordered_products("features", usual_width).alias("products"),
        vectors.polynomial_terms("features", usual_width).alias("polynomial"),
        vectors.dot("features", "features", usual_width).alias("dot"),
    )
    assert_rows(result_df, [([4, 6, 10, 6, 9, 15, 10, 15, 25], expected_terms, 38.0)])
    expanded_df = spark_ml.build_polynomial_expansion().transform(
        spark_ml.to_ml_frame(features_df)
    )
    assert_rows(expanded_df.select(vector_to_array("terms")), [(expected_terms,)])
