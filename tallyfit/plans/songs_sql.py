"""DuckDB reference queries for the jobs that load, split and profile songs."""

# Requires a relation named ``lines``.
PARSING = r"""
cells AS (
    SELECT *, list_transform(string_split(rtrim(line, ','), ','), lambda field: try_cast(
        regexp_extract(
            field, '^[[:space:]]*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?)[[:space:]]*$', 1
        ) AS DOUBLE
    )) AS numbers
    FROM lines
), checked AS (
    SELECT *, len(numbers) > 1 AND len(list_filter(numbers, lambda x: isfinite(x))) = len(numbers)
        AS is_numeric
    FROM cells
), first_numeric AS (
    SELECT arg_min(len(numbers), line_id) AS n_fields FROM checked WHERE is_numeric
), judged AS (
    SELECT line_id, song_file, line,
        CASE WHEN NOT is_numeric THEN 'malformed'
            WHEN len(numbers) <> n_fields THEN 'wrong_width' END AS problem,
        CASE WHEN problem IS NULL THEN numbers[1] END AS label,
        CASE WHEN problem IS NULL THEN numbers[2:] END AS features
    FROM checked, first_numeric
), points AS MATERIALIZED (
    SELECT line_id, song_file, label AS raw_label, label - min(label) OVER () AS label, features,
        ('0x' || md5('42:' || line)[:8])::BIGINT AS draw, draw / 4294967296 AS u,
        CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split,
        CASE WHEN u < 0.8 THEN (('0x' || md5('fold:42:' || line)[:8])::BIGINT % 3)::INT END AS fold
    FROM judged WHERE problem IS NULL
)"""

SONGS = f"lines AS (SELECT * FROM song_lines), {PARSING}"

WIDE_SONGS = f"lines AS (SELECT * FROM wide_song_lines), {PARSING}"

VALIDATED_LINES = f"WITH {SONGS} SELECT line_id, label, features, problem FROM judged"

SONG_FILE_VALIDATION = f"""
WITH {SONGS}
SELECT song_file, count(*) AS n_lines, count(*) FILTER (problem = 'malformed') AS n_malformed,
    count(*) FILTER (problem = 'wrong_width') AS n_wrong_width,
    min(line_id) FILTER (problem IS NOT NULL) AS first_bad_line_id, count(problem) = 0 AS accepted,
    if(accepted, n_lines, 0) AS n_loaded
FROM judged GROUP BY song_file"""

LABELLED_POINTS = (
    f"WITH {SONGS} SELECT line_id, raw_label AS label, features FROM points"
)

SHIFTED_POINTS = f"WITH {SONGS} SELECT line_id, label, features FROM points"

SPLIT_POINTS = f"WITH {SONGS} SELECT line_id, label, features, split, fold FROM points"

SPLIT_MEMBERSHIP = f"WITH {SONGS} SELECT line_id, split, fold FROM points"

POINTS_PER_SPLIT = (
    f"WITH {SONGS} SELECT split, count(*) AS n FROM points GROUP BY split"
)

DATA_SUMMARY = f"""
WITH {SONGS}
SELECT (SELECT count(*) FROM lines) AS n_lines, count(*) AS n_points,
    max(len(features))::INT AS n_features, min(raw_label) AS min_year, max(raw_label) AS max_year,
    min(label) AS min_label, max(label) AS max_label, count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'validation') AS n_validation,
    count(*) FILTER (split = 'test') AS n_test,
    n_train + n_validation + n_test = n_points AS counts_add_up,
    avg(label) FILTER (split = 'train') AS train_mean
FROM points"""

LINE_COUNT = "SELECT count(*) AS n_lines FROM song_lines"

LABEL_RANGE = f"SELECT min_year, max_year, min_label, max_label FROM ({DATA_SUMMARY})"

SPLIT_SIZES = f"SELECT n_train, n_validation, n_test, n_points, counts_add_up FROM ({DATA_SUMMARY})"

MEAN_TRAINING_LABEL = f"SELECT train_mean FROM ({DATA_SUMMARY})"

FIRST_LINES_WITH_POINTS = f"""
WITH {SONGS}
SELECT (row_number() OVER (ORDER BY line_id))::INT AS rank, line_id, line, label, features,
    len(features)::INT AS n_features
FROM judged QUALIFY rank <= 5"""

FIRST_LINES = f"SELECT rank, line_id, line FROM ({FIRST_LINES_WITH_POINTS})"

FIRST_POINT = f"""
SELECT *, len(features)::INT AS n_features FROM ({LABELLED_POINTS}) ORDER BY line_id LIMIT 1"""

TINY_TRAINING_SAMPLE = f"""
WITH {SONGS}
SELECT (row_number() OVER (ORDER BY line_id))::INT AS rank, line_id, label, features[:3] AS features
FROM points WHERE split = 'train' QUALIFY rank <= 4"""

FIRST_TEST_LABELS = f"""
WITH {SONGS}
SELECT (row_number() OVER (ORDER BY line_id))::INT AS rank, line_id, label
FROM points WHERE split = 'test' QUALIFY rank <= 50"""

PAIRWISE_PRODUCTS = f"""
WITH {SONGS}
SELECT line_id, split, label,
    flatten(list_transform(features, lambda a: list_transform(features, lambda b: a * b)))
        AS features
FROM points"""

TERMS = """
terms AS (
    SELECT line_id, split, label, unnest(range(len(features) + 1))::INT AS term,
        unnest([label] || features) AS x
    FROM points
)"""

FEATURE_PROFILE = f"""
WITH {SONGS}, {TERMS}
SELECT split, term, count(*) AS n, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    stddev_pop(x) AS sd,
    CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS label_corr
FROM terms GROUP BY split, term"""

FEATURE_CORRELATIONS = f"""
WITH {WIDE_SONGS}, {TERMS}
SELECT a.term AS term_a, b.term AS term_b, covar_pop(a.x, b.x) AS covariance,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM terms AS a JOIN terms AS b ON a.line_id = b.line_id AND a.term < b.term GROUP BY 1, 2"""
