"""DuckDB reference queries for the final results of streaming jobs with no batch equivalent."""

from tallyfit.plans.access_log_sql import RECORDS
from tallyfit.plans.archive_sql import HOST_SESSIONS, REQUESTS
from tallyfit.plans.lists_sql import FIRST_OCCURRENCES, SECOND_TO_LAST
from tallyfit.plans.models_sql import NUMBERED_WEIGHTS, RIDGE_SOLUTIONS
from tallyfit.plans.songs_sql import SONGS
from tallyfit.plans.tracks_sql import MATCHES

HOSTS_OVER_TEN_REQUESTS = f"""
WITH {RECORDS}
SELECT host, count(*) AS n, list(line_id ORDER BY line_id)[11] AS eleventh_line_id
FROM records GROUP BY host HAVING n > 10"""

ERROR_WINDOWS = f"""
WITH {REQUESTS}, windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, requested_at) - to_minutes(unnest([0, 5]))
        AS window_start
    FROM filled WHERE requested_at IS NOT NULL
)
SELECT window_start, count(*) AS n_requests, count(*) FILTER (status <> 200) AS n_non_ok,
    count(*) FILTER (status = 404) AS n_not_found, sum(bytes)::BIGINT AS total_bytes
FROM windowed GROUP BY window_start"""

SESSION_TOTALS = f"SELECT * EXCLUDE (entry_uri, exit_uri) FROM ({HOST_SESSIONS})"

LIST_STATS = f"""
SELECT seq_id, n_entries, amount AS second_to_last, count(*) AS n_unique_words,
    max(pos) AS last_new_pos
FROM ({SECOND_TO_LAST}) JOIN ({FIRST_OCCURRENCES}) USING (seq_id) GROUP BY ALL"""

LINES_VALIDATED_AT_WIDTH_TWELVE = f"""
WITH {SONGS}, declared AS (
    SELECT *, CASE WHEN NOT is_numeric THEN 'malformed'
        WHEN len(numbers) <> 13 THEN 'wrong_width' END AS problem
    FROM checked
)
SELECT line_id, CASE WHEN problem IS NULL THEN numbers[1] END AS label,
    CASE WHEN problem IS NULL THEN numbers[2:] END AS features, problem
FROM declared"""

RIDGE_ON_ALL_SONGS = f"""
WITH RECURSIVE examples AS MATERIALIZED (
    SELECT 1 AS fit, 0.1::DOUBLE AS penalty, label, features AS terms
    FROM ({LINES_VALIDATED_AT_WIDTH_TWELVE}) WHERE problem IS NULL
), {RIDGE_SOLUTIONS}
{NUMBERED_WEIGHTS}, (SELECT count(*) FROM examples) AS n_points FROM models"""

DAILY_MODEL_ERRORS = f"""
WITH {MATCHES}
SELECT model_id, measured_at::DATE AS measured_day, count(*) AS n_scored,
    avg(base_year + prediction) AS mean_year, count(label) AS n_labelled,
    sqrt(avg((prediction - label) ^ 2)) AS rmse
FROM matches GROUP BY model_id, measured_day"""
