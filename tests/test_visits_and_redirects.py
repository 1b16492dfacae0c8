"""Tests for concurrent sessions and redirect suggestions, using synthetic requests and URIs."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tallyfit.operators.close_strings import edit_distance_join
from tallyfit.plans import access_log, access_log_sql
from tallyfit.sources.tables import create_local_dataframe
from tallyfit.weblog.sessions import count_concurrent_sessions
from tests.support import assert_rows, run_sql, table


def bounded_edit_distance(a, b, limit):
    """Return the Levenshtein distance if it is at most ``limit``, else a value above ``limit``."""
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    mismatch_pos = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if mismatch_pos is None:
        return abs(len(a) - len(b))
    offsets = (0, 1), (1, 0), (1, 1)
    return 1 + min(
        bounded_edit_distance(a[mismatch_pos + i :], b[mismatch_pos + j :], limit - 1)
        for i, j in offsets
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(limit)

    def generate_uri_variant():
        text = rng.choice(
            ["", "/", "/a/é", "/shop/item-123.html", "/😀/" + "x" * 300 + "?q=1"]
        )
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", " ", "1", "é", "😁"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    left_rows, right_rows = (
        [(n, generate_uri_variant()) for n in range(120)] for _ in range(2)
    )
    pairs = [
        (i, j, bounded_edit_distance(a, b, limit))
        for i, a in left_rows
        for j, b in right_rows
    ]
    input_dfs = (
        create_local_dataframe(spark, rows, "id int, text string")
        for rows in (left_rows, right_rows)
    )
    assert_rows(
        edit_distance_join(*input_dfs, limit),
        [pair for pair in pairs if pair[2] <= limit],
    )


def test_suggests_nearest_served_uri_for_each_missing_uri(spark, tables):
    records = run_sql(
        f"{access_log_sql.PARSED_LOG} ORDER BY line_id", tables
    ).to_pylist()
    responses = [(row["request_uri"], row["status"]) for row in records]
    responses = [
        (uri, status)
        for uri, status in responses
        if status in (200, 404) and uri != "0"
    ]
    counts = Counter(responses)
    latest_status = dict(responses)
    lowercased = {uri: uri.encode().lower().decode() for uri in latest_status}
    served_uris = [uri for uri in latest_status if latest_status[uri] == 200]
    expected = []
    for uri in latest_status.keys() - served_uris:
        candidates = (
            (
                bounded_edit_distance(lowercased[uri], lowercased[s], 2),
                -counts[s, 200],
                s,
            )
            for s in served_uris
        )
        distance, _, nearest_uri = min(candidates, default=(3, 0, None))
        expected.append(
            (
                uri,
                counts[uri, 404],
                *((nearest_uri, distance) if distance < 3 else (None, None)),
            )
        )
    assert_rows(access_log.suggest_redirects(spark, tables), expected)


def test_sessions_overlap_at_boundaries_and_count_in_every_hour_they_span(spark):
    def timestamp_at(minutes):
        return datetime(2024, 3, 9, 22) + timedelta(minutes=minutes)

    minutes_by_host = {"long": range(10, 200, 20), "a": [20, 40], "b": [40], "c": [600]}
    requests = [
        (host, timestamp_at(minute))
        for host, minutes in minutes_by_host.items()
        for minute in minutes
    ]
    rows = [(n, *request, "/", 200, 1) for n, request in enumerate(requests)]
    expected = [
        (timestamp_at(0), 3, 3, timestamp_at(40)),
        *((timestamp_at(n), 1, 1, timestamp_at(n)) for n in (60, 120, 180, 600)),
    ]
    assert_rows(
        count_concurrent_sessions(table(spark, "request_archive", rows)), expected
    )
