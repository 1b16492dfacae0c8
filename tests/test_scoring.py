from datetime import datetime

import pytest

from tallyfit.learning.scoring import CurrentPredictions, ModelTable, predictions
from tallyfit.plans import tracks_sql
from tallyfit.sources.journal import Journal
from tallyfit.sources.tables import read_table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    interrupt_at_commit,
    table,
)


def test_predictions_match_sql_when_models_exceed_broadcast_threshold(
    spark, hostile_dir
):
    models = ModelTable(
        read_table(spark, hostile_dir, "weight_sets"), max_broadcast_bytes=0
    )
    predictions_df = predictions(
        read_table(spark, hostile_dir, "track_readings"), models
    )
    assert_matches_sql(predictions_df, tracks_sql.PREDICTIONS, hostile_dir)


def test_upsert_applies_only_newer_readings_with_matching_feature_count(
    spark, tmp_path
):
    models = ModelTable(table(spark, "weight_sets", [(1, 1900, [2.0])]))

    def load_readings(*readings):
        rows = [
            (track_id, datetime(2024, 3, day), None, x) for track_id, day, x in readings
        ]
        current_predictions = CurrentPredictions(spark, str(tmp_path), models)
        current_predictions.load(table(spark, "track_readings", rows))
        return current_predictions.table.read().select("track_id", "predicted_year")

    load_readings((1, 5, [1.0]), (2, 5, [2.0]), (3, 5, [3.0]))
    updates = [(1, 4, [10.0]), (2, 6, [20.0]), (3, 6, [30.0, 30.0]), (4, 1, [40.0])]
    with pytest.raises(Stopped), interrupt_at_commit(1):
        load_readings(*updates)
    for _ in range(2):
        assert_rows(
            load_readings(*updates),
            [(1, 1902.0), (2, 1940.0), (3, 1906.0), (4, 1980.0)],
        )


def test_batched_load_resumes_after_interruption_and_detects_new_readings(
    spark, tmp_path
):
    models = ModelTable(table(spark, "weight_sets", [(1, 1900, [1.0])]))

    def load_readings(n_tracks):
        rows = [(i, datetime(2024, 3, 1), None, [float(i)]) for i in range(n_tracks)]
        current_predictions = CurrentPredictions(spark, str(tmp_path), models)
        current_predictions.load_in_batches(
            table(spark, "track_readings", rows), n_batches=2
        )
        return current_predictions.table.read().select("track_id", "predicted_year")

    with pytest.raises(Stopped), interrupt_at_commit(2):
        load_readings(20)
    for n_tracks, n_commits in [(20, 2), (21, 3)]:
        assert_rows(load_readings(n_tracks), [(i, 1900.0 + i) for i in range(n_tracks)])
        assert Journal(spark, str(tmp_path / "journal")).version == n_commits
