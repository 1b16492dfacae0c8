"""DuckDB reference queries for the access log jobs."""

# RE2's \s excludes the vertical tab, so use a POSIX class to match all ASCII whitespace.
EXTRACTED_FIELDS = r"""
searched AS (
    SELECT line_id, log_file,
        nullif(regexp_extract(line, '^([^[:space:]]+)[[:space:]]', 1), '') AS host,
        regexp_extract_all(line, '\[(\d\d/\w{3}/\d{4}:\d\d:\d\d:\d\d [-+]\d{4})\]', 1)[-1] AS date,
        nullif(regexp_extract(line, '(?s)^.*"\w+[[:space:]]+([^[:space:]]+).*"', 1), '')
            AS request_uri,
        regexp_split_to_array(
            regexp_extract(line, '(?s)^.*"[[:space:]]+([^[:space:]].*)', 1), '[[:space:]]'
        ) AS tokens
    FROM access_lines
), found AS (
    SELECT * EXCLUDE (tokens),
        CASE WHEN regexp_full_match(tokens[1], '\d+') THEN try_cast(tokens[1] AS INT) END AS status,
        CASE WHEN len(tokens) > 1 AND regexp_full_match(tokens[-1], '\d+')
            THEN try_cast(tokens[-1] AS BIGINT) END AS bytes
    FROM searched
)"""

RECORDS = f"""{EXTRACTED_FIELDS}, records AS (
    SELECT line_id, coalesce(host, '0') AS host, coalesce(date, '0') AS date,
        coalesce(request_uri, '0') AS request_uri, coalesce(status, 0) AS status,
        coalesce(bytes, 0) AS bytes
    FROM found
)"""

PARSED_LOG = f"WITH {RECORDS} SELECT * FROM records"

RECOGNISED_REQUESTS = f"""
WITH {RECORDS}
SELECT * FROM records WHERE line_id IN (SELECT line_id FROM found WHERE request_uri IS NOT NULL)"""

RESPONSE_SIZES = f"WITH {RECORDS} SELECT line_id, bytes FROM records"

NON_OK_RECORDS = f"{PARSED_LOG} WHERE status <> 200"

NOT_FOUND_RECORDS = f"{PARSED_LOG} WHERE status = 404"

FAILED_REQUESTS = f"SELECT *, status = 404 AS not_found FROM ({NON_OK_RECORDS})"

NUMBERED_LINES = r"""
WITH texts AS (
    SELECT log_file,
        regexp_split_to_array(string_agg(line || chr(10), '' ORDER BY line_id), '\r\n|\r|\n')[:-2]
            AS lines
    FROM access_lines GROUP BY log_file
)
SELECT log_file, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM texts"""

LOG_FILE_VALIDATION = f"""
WITH {EXTRACTED_FIELDS}, judged AS (
    SELECT *, host IS NULL OR date IS NULL OR request_uri IS NULL OR status IS NULL
        OR bytes IS NULL AS bad
    FROM found
)
SELECT log_file, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
    min(line_id) FILTER (bad) AS first_bad_line_id, n_bad = 0 AS accepted,
    if(accepted, n_lines, 0) AS n_loaded
FROM judged GROUP BY log_file"""

PARSE_QUALITY = f"""
WITH {EXTRACTED_FIELDS}, judged AS (
    SELECT *, list_count([host, date, request_uri, status::TEXT, bytes::TEXT]) AS n_found
    FROM found
)
SELECT log_file, count(*) AS n_lines, n_lines - count(host) AS no_host,
    n_lines - count(date) AS no_date, n_lines - count(request_uri) AS no_uri,
    n_lines - count(status) AS no_status, n_lines - count(bytes) AS no_bytes,
    count(*) FILTER (n_found = 5) AS n_complete, count(*) FILTER (n_found = 0) AS n_unreadable
FROM judged GROUP BY log_file"""

DATED_REQUESTS = rf"""
WITH {RECORDS}, timed AS (
    SELECT *, try_strptime(date[1:20], '%d/%b/%Y:%H:%M:%S')
        - to_minutes(if(date[22] = '-', -1, 1)
            * (try_cast(date[23:24] AS INT) * 60 + try_cast(date[25:26] AS INT))) AS requested_at
    FROM records
    WHERE regexp_full_match(
        date, '../[A-Z][a-z][a-z]/....:([01].|2[0-3]):[0-5].:[0-5]. .((0.|1[0-7])[0-5].|1800)'
    )
)
SELECT line_id, requested_at::DATE AS request_day, requested_at, host, request_uri, status, bytes
FROM timed WHERE requested_at IS NOT NULL"""

HOST_TOTALS = f"""
WITH {RECORDS}, requests AS (
    SELECT coalesce(host, '0') AS host, status, coalesce(bytes, 0) AS bytes, false AS from_log
    FROM (SELECT DISTINCT * FROM request_archive)
    UNION ALL SELECT host, status, bytes, true FROM records
)
SELECT host, count(*) AS n_requests, count(*) FILTER (status = 404) AS n_not_found,
    sum(bytes)::BIGINT AS total_bytes, bool_and(from_log) AS is_new
FROM requests GROUP BY host"""

DISTINCT_LINES = """
SELECT min(line_id) AS line_id, arg_min(log_file, line_id) AS log_file, line,
    count(*) AS n_copies, row_number() OVER (ORDER BY min(line_id)) AS new_pos
FROM access_lines GROUP BY line"""

CONTENT_SIZES = f"""
WITH {RECORDS}
SELECT min(bytes) AS min_bytes, max(bytes) AS max_bytes, avg(bytes) AS mean_bytes FROM records"""

STATUS_COUNTS = (
    f"WITH {RECORDS} SELECT status, count(*) AS n FROM records GROUP BY status"
)

HOST_COUNTS = f"WITH {RECORDS} SELECT host, count(*) AS n FROM records GROUP BY host"

UNIQUE_HOSTS = f"SELECT count(*) AS unique_hosts FROM ({HOST_COUNTS})"

NOT_FOUND_COUNT = f"SELECT count(*) AS n_not_found FROM ({NOT_FOUND_RECORDS})"

NOT_FOUND_PATH_COUNTS = (
    f"SELECT request_uri, count(*) AS n FROM ({NOT_FOUND_RECORDS}) GROUP BY 1"
)

STATUSES_ASCENDING = f"""
SELECT *, (row_number() OVER (ORDER BY n, status))::INT AS rank FROM ({STATUS_COUNTS})"""

TOP_STATUSES = f"""
SELECT *, (row_number() OVER (ORDER BY n DESC, status))::INT AS rank
FROM ({STATUS_COUNTS}) QUALIFY rank <= 100"""

TOP_HOSTS = f"""
SELECT *, (row_number() OVER (ORDER BY n DESC, host))::INT AS rank
FROM ({HOST_COUNTS}) QUALIFY rank <= 10"""

FREQUENT_HOSTS = f"SELECT * FROM ({TOP_HOSTS}) WHERE n > 10"

TOP_ERROR_PATHS = f"""
SELECT request_uri, count(*) AS n, (row_number() OVER (ORDER BY n DESC, request_uri))::INT AS rank
FROM ({NON_OK_RECORDS}) GROUP BY request_uri QUALIFY rank <= 10"""

FIRST_NOT_FOUND_PATHS = f"""
SELECT *, (row_number() OVER (ORDER BY request_uri))::INT AS rank
FROM ({NOT_FOUND_PATH_COUNTS}) QUALIFY rank <= 40"""

TOP_NOT_FOUND_PATHS = f"""
SELECT *, (row_number() OVER (ORDER BY n DESC, request_uri))::INT AS rank
FROM ({NOT_FOUND_PATH_COUNTS}) QUALIFY rank <= 20"""

LOG_OVERVIEW = f"""
SELECT 'statuses' AS report, rank, status::TEXT AS item, n, NULL::DOUBLE AS mean
FROM ({TOP_STATUSES})
UNION ALL SELECT 'top_hosts', rank, host, n, NULL FROM ({TOP_HOSTS})
UNION ALL SELECT 'error_paths', rank, request_uri, n, NULL FROM ({TOP_ERROR_PATHS})
UNION ALL SELECT 'not_found_paths', rank, request_uri, n, NULL FROM ({FIRST_NOT_FOUND_PATHS})
UNION ALL SELECT 'top_not_found', rank, request_uri, n, NULL FROM ({TOP_NOT_FOUND_PATHS})
UNION ALL SELECT unnest(['min_bytes', 'max_bytes', 'mean_bytes']), 1, NULL,
    unnest([min_bytes, max_bytes, NULL]), unnest([NULL, NULL, mean_bytes]) FROM ({CONTENT_SIZES})
UNION ALL SELECT 'unique_hosts', 1, NULL, unique_hosts, NULL FROM ({UNIQUE_HOSTS})
UNION ALL SELECT 'not_found_count', 1, NULL, n_not_found, NULL FROM ({NOT_FOUND_COUNT})"""

FAILING_PATHS = f"""
WITH {RECORDS}
SELECT request_uri, count(*) AS n_requests, count(*) FILTER (status <> 200) AS n_non_ok,
    count(*) FILTER (status = 404) AS n_not_found, n_non_ok / n_requests AS non_ok_rate
FROM records GROUP BY request_uri HAVING n_non_ok > 0"""

NOT_FOUND_FRAGMENTS = f"""
WITH starts AS (
    SELECT request_uri, unnest(generate_series(1, greatest(length(request_uri) - 7, 1))) AS start
    FROM ({NOT_FOUND_RECORDS})
), grams AS (SELECT request_uri, substr(request_uri, start, 8) AS gram FROM starts)
SELECT gram, count(*) AS n, count(DISTINCT request_uri) AS n_uris,
    (row_number() OVER (ORDER BY n DESC, gram))::INT AS rank
FROM grams GROUP BY gram QUALIFY rank <= 20"""

NEWLY_BROKEN_PATHS = f"""
WITH {RECORDS}, served AS (
    SELECT request_uri, count(DISTINCT request_id) AS n_ok_before
    FROM request_archive WHERE status = 200 GROUP BY request_uri
), broken AS (
    SELECT request_uri, count(*) FILTER (status = 404) AS n_not_found,
        count(DISTINCT host) FILTER (status = 404) AS n_hosts
    FROM records WHERE request_uri <> '0' GROUP BY request_uri
    HAVING arg_max(status, line_id) = 404
)
SELECT * FROM served JOIN broken USING (request_uri)"""

# Exact counts for validating the heavy-hitter sketches.
EXACT_ITEM_COUNTS = f"""
WITH {RECORDS}, items AS (
    SELECT 'host' AS kind, host AS item FROM records
    UNION ALL SELECT 'error_path', request_uri FROM records WHERE status <> 200
    UNION ALL SELECT 'not_found_path', request_uri FROM records WHERE status = 404
)
SELECT kind, item, count(*) AS n, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total
FROM items GROUP BY kind, item"""
