"""DuckDB reference queries for the jobs that score track readings."""

from tallyfit.plans.models_sql import RIDGE
from tallyfit.plans.songs_sql import SONGS, TERMS

USABLE_READINGS = """
usable AS MATERIALIZED (
    SELECT DISTINCT * FROM track_readings
    WHERE len(features) > 0 AND len(list_filter(features, lambda x: isfinite(x))) = len(features)
)"""

MATCHES = f"""{USABLE_READINGS}, sound_models AS MATERIALIZED (
    SELECT * FROM weight_sets WHERE len(list_filter(weights, lambda w: isfinite(w))) = len(weights)
), matches AS MATERIALIZED (
    SELECT *, list_dot_product(weights, features) AS prediction,
        CASE WHEN isfinite(release_year) THEN release_year - base_year END AS label
    FROM usable JOIN sound_models ON len(weights) = len(features)
)"""

PREDICTIONS = f"""
WITH {MATCHES} SELECT model_id, track_id, measured_at, prediction, label FROM matches"""

MODEL_ERRORS = f"""
WITH {MATCHES}
SELECT model_id, count(label) AS n, sqrt(avg((prediction - label) ^ 2)) AS rmse
FROM weight_sets LEFT JOIN matches USING (model_id) GROUP BY model_id"""

GRADIENTS = f"""
WITH {MATCHES}, terms AS (
    SELECT model_id, generate_subscripts(features, 1)::INT AS term,
        unnest(features) * (prediction - label) AS summand
    FROM matches WHERE label IS NOT NULL
)
SELECT model_id, term, sum(summand) AS gradient, count(*) AS n FROM terms GROUP BY model_id, term"""

POLYNOMIAL_TERMS = f"""
WITH {USABLE_READINGS}
SELECT track_id, measured_at, features,
    flatten(list_transform(
        features, lambda b, j: [b] || list_transform(features[:j], lambda a: a * b)
    )) AS poly_features
FROM usable"""

FEATURE_DRIFT = f"""
WITH {SONGS}, {TERMS}, {USABLE_READINGS}, trained AS (
    SELECT term, avg(x) AS mean_x, stddev_pop(x) AS sd, max(term) OVER () AS width
    FROM terms WHERE split = 'train' GROUP BY term
), measured AS (
    SELECT measured_at::DATE AS measured_day, len(features) AS width,
        generate_subscripts(features, 1)::INT AS term, unnest(features) AS x
    FROM usable
)
SELECT measured_day, term, count(*) AS n, avg(x) AS mean_value,
    avg((x - mean_x) / nullif(sd, 0)) AS shift
FROM measured JOIN trained USING (term, width) GROUP BY measured_day, term"""

ESTIMATED_YEARS = f"""
WITH {RIDGE}, {USABLE_READINGS}, undated AS (
    SELECT track_id FROM track_readings GROUP BY track_id
    HAVING count(*) FILTER (isfinite(release_year)) = 0
), estimates AS (
    SELECT track_id, measured_at,
        intercept + list_dot_product(weights, features) + (SELECT min(raw_label) FROM points)
            AS predicted_year
    FROM usable JOIN models ON len(weights) = len(features)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY measured_at DESC) = 1
)
SELECT * FROM undated LEFT JOIN estimates USING (track_id)"""

CURRENT_PREDICTIONS = f"""
WITH {MATCHES}
SELECT model_id, track_id, measured_at, base_year + prediction AS predicted_year FROM matches
QUALIFY row_number() OVER (PARTITION BY model_id, track_id ORDER BY measured_at DESC) = 1"""

# The exact absolute errors whose percentiles the quantile sketches approximate.
ABSOLUTE_ERRORS = f"""
WITH {MATCHES}
SELECT model_id, list(abs(prediction - label)) AS errors
FROM matches WHERE label IS NOT NULL GROUP BY model_id"""
