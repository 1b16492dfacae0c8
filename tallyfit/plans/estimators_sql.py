"""DuckDB reference queries for the ``pyspark.ml`` jobs."""

from tallyfit.plans.models_sql import FOLD_ERRORS, RIDGE, RIDGE_ERRORS
from tallyfit.plans.songs_sql import SONGS

ESTIMATOR_INPUT = f"WITH {SONGS} SELECT line_id, split, label, features FROM points"

RIDGE_PREDICTIONS = f"WITH {RIDGE} SELECT line_id, split, label, prediction FROM scored"

RIDGE_TEST_ERROR = f"SELECT n, rmse FROM ({RIDGE_ERRORS}) WHERE split = 'test'"

PENALTY_SCORES = (
    f"SELECT penalty, max(cv_rmse) AS cv_rmse FROM ({FOLD_ERRORS}) GROUP BY penalty"
)
