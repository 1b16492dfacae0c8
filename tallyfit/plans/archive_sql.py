"""DuckDB reference queries for the request archive jobs."""

from tallyfit.plans.models_sql import RIDGE_SOLUTIONS

REQUESTS = """
requests AS (SELECT DISTINCT * FROM request_archive), filled AS (
    SELECT request_id, coalesce(host, '0') AS host, requested_at, requested_at::DATE AS request_day,
        coalesce(request_uri, '0') AS request_uri, coalesce(status, 0) AS status,
        coalesce(bytes, 0) AS bytes
    FROM requests
), placed AS (SELECT * FROM requests WHERE host IS NOT NULL AND requested_at IS NOT NULL)"""

DAILY_TRAFFIC = f"""
WITH {REQUESTS}
SELECT request_day, count(*) AS n_requests, count(DISTINCT host) AS unique_hosts,
    n_requests / unique_hosts AS requests_per_host, count(*) FILTER (status <> 200) AS n_non_ok,
    count(*) FILTER (status = 404) AS n_not_found, sum(bytes)::BIGINT AS total_bytes
FROM filled WHERE request_day IS NOT NULL GROUP BY request_day"""

HOURLY_ERROR_RATES = f"""
WITH {REQUESTS}, hours AS (
    SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_requests,
        count(*) FILTER (status <> 200) AS n_non_ok, count(*) FILTER (status = 404) AS n_not_found
    FROM filled WHERE requested_at IS NOT NULL GROUP BY hour_start
)
SELECT *, n_non_ok / n_requests AS non_ok_rate,
    sum(n_non_ok) OVER earlier / sum(n_requests) OVER earlier AS prior_rate
FROM hours
WINDOW earlier AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)"""

DAILY_MISSING_PATHS = f"""
WITH {REQUESTS}
SELECT request_day,
    (row_number() OVER (PARTITION BY request_day ORDER BY count(*) DESC, request_uri))::INT AS rank,
    request_uri, count(*) AS n, count(DISTINCT host) AS n_hosts
FROM filled WHERE status = 404 AND request_day IS NOT NULL
GROUP BY request_day, request_uri QUALIFY rank <= 20"""

SIZES_BY_STATUS = f"""
WITH {REQUESTS}
SELECT coalesce(status, 0) AS status, count(*) AS n_requests,
    min(coalesce(bytes, 0)) AS min_bytes, max(coalesce(bytes, 0)) AS max_bytes,
    avg(coalesce(bytes, 0)) AS mean_bytes, count(bytes) AS n_sized, avg(bytes) AS mean_sized,
    list(bytes ORDER BY bytes NULLS LAST)[(n_sized * 50 + 99) // 100] AS median_sized,
    list(bytes ORDER BY bytes NULLS LAST)[(n_sized * 99 + 99) // 100] AS p99_sized
FROM requests GROUP BY 1"""

HOST_PROFILES = f"""
WITH {REQUESTS}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY host, request_uri) AS n_same FROM filled
)
SELECT host, count(*) AS n_requests, count(*) FILTER (status = 404) AS n_not_found,
    sum(bytes)::BIGINT AS total_bytes, count(DISTINCT request_uri) AS n_uris,
    first(request_uri ORDER BY n_same DESC, request_uri) AS top_uri,
    min(requested_at) AS first_at, max(requested_at) AS last_at
FROM counted GROUP BY host"""

HOST_PEAK_RATES = f"""
WITH {REQUESTS}, minutes AS (
    SELECT host, date_trunc('minute', requested_at) AS minute_start, count(*) AS n
    FROM filled WHERE requested_at IS NOT NULL GROUP BY host, minute_start
)
SELECT host, sum(n)::BIGINT AS n_requests, count(*) AS active_minutes, max(n) AS peak_requests,
    first(minute_start ORDER BY n DESC, minute_start) AS peak_minute
FROM minutes GROUP BY host"""

DIRECTORY_ROLLUP = f"""
WITH {REQUESTS}, stepped AS (
    SELECT *, string_split(split_part(request_uri, '?', 1), '/') AS steps
    FROM filled WHERE starts_with(request_uri, '/')
), levels AS (SELECT *, unnest(range(len(steps) - 1))::INT AS depth FROM stepped)
SELECT array_to_string(steps[:depth + 1], '/') || '/' AS directory, depth, count(*) AS n_requests,
    count(*) FILTER (status = 404) AS n_not_found, sum(bytes)::BIGINT AS total_bytes,
    count(DISTINCT host) AS unique_hosts
FROM levels GROUP BY directory, depth"""

NEW_AND_RETURNING_HOSTS = f"""
WITH {REQUESTS}, visits AS (
    SELECT host, requested_at::DATE AS request_day,
        (min(requested_at) OVER (PARTITION BY host))::DATE AS first_day
    FROM placed
), days AS (
    SELECT request_day, count(DISTINCT host) FILTER (request_day = first_day) AS new_hosts,
        count(DISTINCT host) FILTER (request_day > first_day) AS returning_hosts
    FROM visits GROUP BY request_day
)
SELECT *, (SELECT count(DISTINCT host) FROM visits WHERE visits.request_day <= days.request_day)
    AS hosts_to_date
FROM days"""

LATE_REQUESTS = f"""
WITH {REQUESTS}, delays AS (
    SELECT request_day,
        (epoch_us(max(requested_at) OVER (ORDER BY request_id)) - epoch_us(requested_at)) // 1000000
            AS delay
    FROM filled WHERE requested_at IS NOT NULL
)
SELECT request_day, count(*) AS n_requests, count(*) FILTER (delay > 60) AS over_minute,
    count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
    max(delay) AS max_delay_s
FROM delays GROUP BY request_day"""

HOST_SESSIONS = f"""
WITH {REQUESTS}, gaps AS (
    SELECT *, requested_at > lag(requested_at) OVER in_order + INTERVAL 30 MINUTES AS after_gap
    FROM placed WINDOW in_order AS (PARTITION BY host ORDER BY requested_at, request_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY host ORDER BY requested_at, request_id)
        AS visit
    FROM gaps
)
SELECT host, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
    sum(coalesce(bytes, 0))::BIGINT AS total_bytes,
    list(request_uri ORDER BY requested_at, request_id)[1] AS entry_uri,
    list(request_uri ORDER BY requested_at, request_id)[-1] AS exit_uri
FROM numbered GROUP BY host, visit"""

CONCURRENT_VISITS = f"""
WITH visit_hours AS MATERIALIZED (
    SELECT started_at, ended_at,
        unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR))
            AS hour_start
    FROM ({HOST_SESSIONS})
), instants AS (
    SELECT DISTINCT hour_start, greatest(started_at, hour_start) AS instant FROM visit_hours
), counted AS (
    SELECT hour_start, count(*) AS n_visits,
        count(*) FILTER (instant BETWEEN started_at AND ended_at) AS peak_visits, instant AS peak_at
    FROM instants JOIN visit_hours USING (hour_start) GROUP BY hour_start, instant
)
SELECT * FROM counted
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_visits DESC, peak_at) = 1"""

BROKEN_LINK_SOURCES = f"""
WITH {REQUESTS}, traced AS (
    SELECT miss.host, page.request_uri AS source_uri, miss.request_uri AS missing_uri
    FROM placed AS miss JOIN placed AS page USING (host)
    WHERE miss.status = 404 AND miss.request_uri IS NOT NULL AND page.status = 200
        AND (page.request_uri LIKE '%/' OR page.request_uri LIKE '%.html')
        AND page.requested_at BETWEEN miss.requested_at - INTERVAL 30 MINUTES AND miss.requested_at
        AND (page.requested_at < miss.requested_at OR page.request_id < miss.request_id)
    QUALIFY row_number() OVER (
        PARTITION BY miss.request_id ORDER BY page.requested_at DESC, page.request_id DESC
    ) = 1
)
SELECT source_uri, missing_uri, count(*) AS n, count(DISTINCT host) AS n_hosts
FROM traced GROUP BY source_uri, missing_uri"""

PAGE_TRANSITIONS = f"""
WITH {REQUESTS}, moves AS (
    SELECT lag(request_uri) OVER in_order AS from_uri, request_uri AS to_uri,
        epoch_us(requested_at) - epoch_us(lag(requested_at) OVER in_order) AS microseconds
    FROM placed WHERE status = 200 AND (request_uri LIKE '%/' OR request_uri LIKE '%.html')
    WINDOW in_order AS (PARTITION BY host ORDER BY requested_at, request_id)
)
SELECT from_uri, to_uri, count(*) AS n, avg(microseconds // 1000000) AS mean_stay_s
FROM moves WHERE microseconds <= 1800000000 GROUP BY from_uri, to_uri"""

EXIT_PATHS = f"""
WITH {REQUESTS}, routes AS (
    SELECT list(coalesce(request_uri, '0') ORDER BY requested_at, request_id) AS uris,
        list(status ORDER BY requested_at, request_id)[-1] AS last_status
    FROM placed GROUP BY host HAVING count(*) > 1
)
SELECT uris[-2] AS previous_uri, uris[-1] AS exit_uri, count(*) AS n_hosts,
    count(*) FILTER (last_status = 404) AS n_not_found
FROM routes GROUP BY previous_uri, exit_uri"""

FIRST_VISITS = f"""
WITH {REQUESTS}, firsts AS (
    SELECT *, count(*) OVER (PARTITION BY host, request_uri) AS n_requests
    FROM placed WHERE request_uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, request_uri ORDER BY requested_at, request_id) = 1
)
SELECT host, request_uri,
    row_number() OVER (PARTITION BY host ORDER BY requested_at, request_id) AS step,
    requested_at AS first_at, n_requests
FROM firsts"""

DEMAND_FORECAST = f"""
WITH RECURSIVE {REQUESTS}, known AS (
    SELECT request_uri, requested_at::DATE AS request_day
    FROM requests WHERE request_uri IS NOT NULL AND requested_at IS NOT NULL
), lagged AS (
    SELECT request_uri, request_day + age::INT AS target_day, list(age) AS ages
    FROM (SELECT *, unnest(range(8)) AS age FROM known) GROUP BY 1, 2 HAVING max(age) > 0
), windows AS (
    SELECT request_uri, target_day,
        list_transform(range(8), lambda k: len(list_filter(ages, lambda a: a = k))::DOUBLE) AS daily
    FROM lagged
), examples AS (
    SELECT 1 AS fit, 0.1::DOUBLE AS penalty, daily[1] AS label, daily[2:] AS terms FROM windows
    WHERE target_day BETWEEN (SELECT min(request_day) + 7 FROM known)
        AND (SELECT max(request_day) FROM known)
), {RIDGE_SOLUTIONS}
SELECT request_uri, target_day AS forecast_day,
    intercept + list_dot_product(weights, daily[2:]) AS forecast
FROM windows, models WHERE target_day = (SELECT max(request_day) + 1 FROM known)"""

# Exact values for validating the sketch estimates.
EXACT_DISTINCT_HOSTS = f"""
WITH {REQUESTS}, visits AS (SELECT DISTINCT host, request_day AS seen_on FROM filled)
SELECT request_day, count(DISTINCT host) FILTER (seen_on = request_day) AS hosts_day,
    count(DISTINCT host) FILTER (seen_on > request_day - 7) AS hosts_week,
    count(DISTINCT host) AS hosts_to_date
FROM (SELECT DISTINCT request_day FROM filled) JOIN visits ON seen_on <= request_day
GROUP BY request_day"""

DAILY_SIZES = f"""
WITH {REQUESTS}
SELECT requested_at::DATE AS request_day, list(bytes) AS sizes
FROM requests WHERE requested_at IS NOT NULL AND bytes IS NOT NULL GROUP BY request_day"""
