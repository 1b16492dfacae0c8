"""DuckDB reference queries for the model-fitting jobs."""

from tallyfit.plans.songs_sql import SONGS

# Turns ``examples(fit, penalty, label, terms)`` into ``models(fit, weights, intercept)``, by
# Gauss-Jordan elimination of each fit's ridge equations. Assumes that no term is constant.
RIDGE_SOLUTIONS = """
entries AS MATERIALIZED (
    SELECT fit, example, generate_subscripts(terms || [label], 1) AS j,
        unnest(terms || [label]) AS x
    FROM (SELECT *, row_number() OVER () AS example FROM examples)
), fits AS (
    SELECT fit, max(len(terms)) AS d, max(penalty) / stddev_pop(label) AS ridge,
        avg(label) AS label_mean
    FROM examples GROUP BY fit
), covariances AS (
    SELECT fit, a.j AS i, b.j AS j, covar_pop(a.x, b.x) AS c, avg(a.x) AS term_mean
    FROM entries AS a JOIN entries AS b USING (fit, example) GROUP BY ALL
), elimination AS (
    SELECT fit, d, i, max(term_mean) AS term_mean, 0 AS done,
        list(c * if(i = j, 1 + ridge, 1) ORDER BY j) AS equation
    FROM covariances JOIN fits USING (fit) WHERE i <= d GROUP BY fit, d, i
    UNION ALL
    SELECT e.fit, e.d, e.i, e.term_mean, e.done + 1,
        list_transform(e.equation, lambda c, j: if(
            e.i = p.i, c / p.equation[p.i], c - e.equation[p.i] * p.equation[j] / p.equation[p.i]
        ))
    FROM elimination AS e JOIN elimination AS p ON p.fit = e.fit AND p.i = e.done + 1
), models AS (
    SELECT fit, list(equation[-1] ORDER BY i) AS weights,
        max(label_mean) - sum(equation[-1] * term_mean) AS intercept
    FROM elimination JOIN fits USING (fit, d) WHERE done = d GROUP BY fit
)"""

# Fits on the training split of ``expanded`` (the points plus ``penalty`` and ``terms`` columns),
# then scores every row.
SCORED = f"""
examples AS (SELECT 1 AS fit, * FROM expanded WHERE split = 'train'), {RIDGE_SOLUTIONS}, scored AS (
    SELECT expanded.*, intercept + list_dot_product(weights, terms) AS prediction
    FROM expanded, models
)"""

RIDGE = f"""
RECURSIVE {SONGS},
expanded AS (SELECT *, 0.1::DOUBLE AS penalty, features AS terms FROM points), {SCORED}"""

# At a penalty of 1e-10, omitting duplicate products (a * b and b * a) and the L1 term has a
# negligible effect on predictions.
PRODUCTS = "flatten(list_transform(features, lambda b, j: list_transform(features[:j], lambda a: a * b)))"

INTERACTION = f"""
RECURSIVE {SONGS},
expanded AS (SELECT *, 1e-10 AS penalty, {PRODUCTS} AS terms FROM points), {SCORED}"""

POLYNOMIAL = f"""
RECURSIVE {SONGS},
expanded AS (SELECT *, 1e-10 AS penalty, features || {PRODUCTS} AS terms FROM points), {SCORED}"""

BASELINE = f"""
{SONGS}, scored AS (
    SELECT *, (SELECT avg(label) FROM points WHERE split = 'train') AS prediction FROM points
)"""

RMSE = "sqrt(avg((prediction - label) ^ 2))"

ERRORS_BY_SPLIT = f"""
SELECT split, count(label) AS n, {RMSE} AS rmse
FROM (VALUES ('train'), ('validation'), ('test')) AS splits (split) LEFT JOIN scored USING (split)
GROUP BY split"""

BASELINE_PREDICTIONS = (
    f"WITH {BASELINE} SELECT line_id, split, label, prediction FROM scored"
)

BASELINE_ERRORS = f"""
WITH {BASELINE}
SELECT split, n, (SELECT max(prediction) FROM scored) AS prediction, rmse
FROM ({ERRORS_BY_SPLIT})"""

NUMBERED_WEIGHTS = """
SELECT unnest(range(len(weights) + 1))::INT AS term, unnest([intercept] || weights) AS weight"""

RIDGE_WEIGHTS = f"WITH {RIDGE} {NUMBERED_WEIGHTS} FROM models"

RIDGE_ERRORS = f"WITH {RIDGE} {ERRORS_BY_SPLIT}"

RIDGE_VALIDATION_ERROR = f"SELECT * FROM ({RIDGE_ERRORS}) WHERE split = 'validation'"

RIDGE_VALIDATION_PREDICTIONS = f"""
WITH {RIDGE} SELECT line_id, label, prediction FROM scored WHERE split = 'validation'"""

FIRST_VALIDATION_PREDICTIONS = f"""
SELECT (row_number() OVER (ORDER BY line_id))::INT AS rank, line_id, prediction
FROM ({RIDGE_VALIDATION_PREDICTIONS}) QUALIFY rank <= 10"""

RIDGE_ERRORS_BY_FILE = f"""
WITH {RIDGE} SELECT song_file, count(*) AS n, {RMSE} AS rmse FROM scored GROUP BY song_file"""

RIDGE_ERRORS_BY_DECADE = f"""
WITH {RIDGE}
SELECT (floor(raw_label / 10) * 10)::BIGINT AS decade, count(*) AS n,
    avg(prediction - label) AS bias, {RMSE} AS rmse,
    sqrt(avg((label_mean - label) ^ 2)) AS baseline_rmse
FROM scored, fits WHERE split = 'test' GROUP BY 1"""

LEARNING_CURVE = f"""
WITH RECURSIVE {SONGS},
shares (fit, below) AS (VALUES (10, 0.08), (25, 0.2), (50, 0.4), (100, 0.8)), examples AS (
    SELECT fit, 0.1::DOUBLE AS penalty, label, features AS terms
    FROM points JOIN shares ON u < below
), {RIDGE_SOLUTIONS}, scored AS (
    SELECT *, (intercept + list_dot_product(weights, features) - label) ^ 2 AS square
    FROM points, models
)
SELECT fit AS "percent", count(*) FILTER (u < below) AS n_train,
    sqrt(avg(square) FILTER (u < below)) AS train_rmse,
    sqrt(avg(square) FILTER (split = 'validation')) AS validation_rmse
FROM shares LEFT JOIN scored USING (fit) GROUP BY fit"""

# Fit j drops feature j. Features are 1-indexed, so fit 0 is the full model.
FEATURE_IMPORTANCE = f"""
WITH RECURSIVE {SONGS}, reduced AS (
    SELECT *, 0.1::DOUBLE AS penalty, list_filter(features, lambda x, j: j <> fit) AS terms
    FROM (SELECT *, unnest(range(len(features) + 1))::INT AS fit FROM points)
), examples AS (SELECT * FROM reduced WHERE split = 'train'), {RIDGE_SOLUTIONS}
SELECT fit AS term,
    sqrt(avg((intercept + list_dot_product(weights, terms) - label) ^ 2)) AS rmse_without,
    rmse_without - first(rmse_without) OVER (ORDER BY fit) AS rmse_increase
FROM reduced JOIN models USING (fit) WHERE split = 'validation' GROUP BY fit QUALIFY fit > 0"""

# Fit 10 * g + k uses penalty g and holds out fold k. There is no fold 3, so k = 3 refits on the
# full training split.
CROSS_VALIDATION = f"""
RECURSIVE {SONGS}, grid AS (
    SELECT 10 * grid_index + left_out AS fit, *
    FROM (VALUES (1, 1e-10), (2, 1e-5), (3, 1e0)) AS penalties (grid_index, penalty),
        range(4) AS folds (left_out)
), examples AS (
    SELECT fit, penalty, label, features AS terms FROM points JOIN grid ON fold <> left_out
), {RIDGE_SOLUTIONS}, scores AS (
    SELECT grid_index, fold, penalty, count(*) AS n,
        sqrt(avg((intercept + list_dot_product(weights, features) - label) ^ 2)) AS fold_rmse,
        avg(fold_rmse) OVER (PARTITION BY grid_index) AS cv_rmse
    FROM models JOIN grid USING (fit) JOIN points ON fold = left_out
    GROUP BY grid_index, fold, penalty
)"""

FOLD_ERRORS = f"WITH {CROSS_VALIDATION} SELECT * FROM scores"

BEST_PENALTY_WEIGHTS = f"""
WITH {CROSS_VALIDATION}, best AS (SELECT * FROM scores ORDER BY cv_rmse, grid_index LIMIT 1)
{NUMBERED_WEIGHTS}, penalty, cv_rmse FROM models JOIN best ON fit = 10 * grid_index + 3"""

# Runs gradient descent from w = 0 for each row of ``trials(alpha, n_steps, n_batches)``.
DESCENT = """
train_entries AS MATERIALIZED (
    SELECT draw, label, features, generate_subscripts(features, 1) AS j, unnest(features) AS x
    FROM points WHERE split = 'train'
), descent AS (
    SELECT *, 0 AS step,
        (SELECT list_transform(any_value(features), lambda x: 0::DOUBLE) FROM points) AS weights
    FROM trials
    UNION ALL
    SELECT alpha, n_steps, n_batches, step + 1,
        list(weights[j] - alpha / sqrt(step + 1) * coalesce(slope, 0) ORDER BY j)
    FROM (
        SELECT alpha, n_steps, n_batches, step, j, any_value(weights) AS weights,
            avg((list_dot_product(weights, features) - label) * x)
                FILTER (draw % n_batches = step % n_batches) AS slope
        FROM descent, train_entries WHERE step < n_steps GROUP BY 1, 2, 3, 4, 5
    )
    GROUP BY alpha, n_steps, n_batches, step
), errors AS (
    SELECT alpha, step, sqrt(avg(square) FILTER (split = 'train')) AS train_rmse,
        sqrt(avg(square) FILTER (split = 'validation')) AS validation_rmse
    FROM (
        SELECT *, (list_dot_product(weights, features) - label) ^ 2 AS square FROM descent, points
    )
    GROUP BY alpha, step
)"""

TRIALS = f"RECURSIVE {SONGS}, trials (alpha, n_steps, n_batches) AS"

ONE_INDEXED_WEIGHTS = (
    "SELECT generate_subscripts(weights, 1)::INT AS term, unnest(weights) AS weight"
)

DESCENT_WEIGHTS = f"""
WITH {TRIALS} (VALUES (1e-3, 50, 1)), {DESCENT} {ONE_INDEXED_WEIGHTS} FROM descent WHERE step = 50"""

MINIBATCH_WEIGHTS = f"""
WITH {TRIALS} (VALUES (1e-3, 50, 10)), {DESCENT} {ONE_INDEXED_WEIGHTS} FROM descent WHERE step = 50"""

DESCENT_ERRORS = f"""
WITH {TRIALS} (VALUES (1e-3, 50, 1)), {DESCENT}
SELECT step AS iteration, train_rmse, validation_rmse FROM errors WHERE step > 0"""

DESCENT_VALIDATION_ERROR = f"""
WITH {TRIALS} (VALUES (1e-3, 50, 1)), {DESCENT}
SELECT 'validation' AS split, (SELECT count(*) FROM points WHERE split = 'validation') AS n,
    validation_rmse AS rmse
FROM errors WHERE step = 50"""

STEP_SIZE_TRIALS = f"""
WITH {TRIALS} (SELECT unnest([1e-4, 3e-4, 1e-3, 3e-3, 1e-2]), 50, 1), {DESCENT}, ends AS (
    SELECT alpha, final.train_rmse > start.train_rmse AS diverged,
        if(diverged, NULL, final.train_rmse) AS train_rmse,
        if(diverged, NULL, final.validation_rmse) AS validation_rmse
    FROM errors AS final JOIN errors AS start USING (alpha) WHERE final.step = 50 AND start.step = 0
)
SELECT (row_number() OVER (ORDER BY alpha))::INT AS trial, *,
    validation_rmse IS NOT NULL
        AND row_number() OVER (ORDER BY validation_rmse NULLS LAST, alpha) = 1 AS is_best
FROM ends"""

CONVERGED_DESCENT_WEIGHTS = f"""
WITH {TRIALS} (VALUES (1e-3, 500, 1)), {DESCENT}, stop AS (
    SELECT step, train_rmse,
        abs(train_rmse - lag(train_rmse) OVER steps) <= 1e-4 * lag(train_rmse) OVER steps
            AS converged
    FROM errors WINDOW steps AS (ORDER BY step)
    QUALIFY converged OR step = 500 ORDER BY step LIMIT 1
)
{ONE_INDEXED_WEIGHTS}, step AS n_steps, train_rmse, converged FROM descent JOIN stop USING (step)"""

INTERACTION_WEIGHTS = f"""
WITH {INTERACTION}, pairs AS (
    SELECT [[0, 0]] || flatten(list_transform(
        any_value(features), lambda x, b: list_transform(generate_series(1, b), lambda a: [a, b])
    )) AS pair
    FROM points
)
SELECT unnest(pair)[1]::INT AS term_a, unnest(pair)[2]::INT AS term_b,
    unnest([intercept] || weights) AS weight
FROM models, pairs"""

INTERACTION_ERRORS = f"WITH {INTERACTION} {ERRORS_BY_SPLIT} HAVING split <> 'train'"

INTERACTION_TEST_PREDICTIONS = f"""
WITH {INTERACTION} SELECT line_id, label, prediction FROM scored WHERE split = 'test'"""

POLYNOMIAL_ERRORS = f"WITH {POLYNOMIAL} {ERRORS_BY_SPLIT}"

FINAL_DESCENT_ERRORS = f"""
WITH {TRIALS} (VALUES (1e-3, 50, 1)), {DESCENT}, scored AS (
    SELECT *, list_dot_product(weights, features) AS prediction FROM points, descent WHERE step = 50
) {ERRORS_BY_SPLIT}"""

MODEL_COMPARISON = f"""
SELECT 'baseline' AS model, split, rmse FROM ({BASELINE_ERRORS})
UNION ALL SELECT 'gradient_descent', split, rmse FROM ({FINAL_DESCENT_ERRORS}) WHERE split <> 'test'
UNION ALL SELECT if(split = 'test', 'expanded_ridge', 'ridge'), split, rmse
    FROM ({RIDGE_ERRORS}) WHERE split <> 'train'
UNION ALL SELECT 'tuned_ridge', 'cv', min(cv_rmse) FROM ({FOLD_ERRORS})
UNION ALL SELECT 'interaction', split, rmse FROM ({INTERACTION_ERRORS})"""

MODEL_SELECTION = f"""
WITH candidates AS (
    SELECT 1 AS place, 'baseline' AS model, split, rmse FROM ({BASELINE_ERRORS})
    UNION ALL SELECT 2, 'gradient_descent', split, rmse FROM ({FINAL_DESCENT_ERRORS})
    UNION ALL SELECT 3, 'ridge', split, rmse FROM ({RIDGE_ERRORS})
    UNION ALL SELECT 4, 'interaction', split, rmse FROM ({INTERACTION_ERRORS})
    UNION ALL SELECT 5, 'polynomial', split, rmse FROM ({POLYNOMIAL_ERRORS})
)
SELECT model, max(rmse) FILTER (split = 'validation') AS validation_rmse,
    max(rmse) FILTER (split = 'test') AS test_rmse,
    row_number() OVER (ORDER BY validation_rmse, place) = 1 AS chosen
FROM candidates GROUP BY model, place"""
