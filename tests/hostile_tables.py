"""Generate small input tables covering the edge cases that their schemas allow.

All hosts, addresses and malformed lines are synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta

from tallyfit.sources.tables import table_path
from tests.support import table

HOSTS = [
    "proxy",
    "proxy",
    "proxy",
    "Proxy",
    "0",
    "",
    "é",
    "e\u0301",
    "🙂",
    "\uffff",
    None,
]
URIS = [
    "/",
    "/a/",
    "/a/b.html",
    "/A/b.html",
    "/a//c?x=/y/",
    "/gone",
    "0",
    "",
    "/🙂/é.html",
    None,
]
WORDS = [
    "a",
    "A",
    "a ",
    "",
    "ab",
    "ba",
    "aaaa",
    "é",
    "e\u0301",
    "🙂🙂",
    "\uffff",
    "x\ny",
    None,
]
DATES = [
    "10/Mar/2024:02:30:00 -0000",
    "09/Mar/2024:23:59:59 -0330",
    "01/Mar/2024:00:00:00 +1800",
    "29/Feb/2024:12:00:00 +0545",
    "01/Mar/2024:00:00:00 +1801",
    "30/Feb/2024:00:00:00 -0400",
    "01/mar/2024:00:00:00 -0400",
    "01/Mar/2024:24:00:00 -0400",
    "01/Mar/2024:23:59:60 -0400",
]
BAD_NUMBERS = ["", "NaN", "1e999", "1f", "0x1p3", "1,2", "1.2.3"]
LOG_FILES = ["a.log", "_b 100%+.log", "ü/c=1.log", "007", ""]


def corrupt_line(line: str, rng: random.Random) -> str:
    """Truncate the line at either end, or insert junk characters or a copy of the line."""
    position = rng.randrange(len(line) + 1)
    junk = rng.choice(
        ['"', '" ', " ", "\t", "\x0b", "\u2028", "[", '"x ', "0", "٣", "#", line]
    )
    return rng.choice(
        [line[:position], line[position:], line[:position] + junk + line[position:]]
    )


def generate_log_line(rng: random.Random) -> str:
    status = rng.choice(
        ["200", "200", "404", "404", "302", "0", "0404", "OK", "2147483648"]
    )
    size = rng.choice(["0", "17", "3000000000", "-", "+5", "9223372036854775808"])
    request = f"GET {rng.choice(URIS)}{rng.choice([' HTTP/1.1', ''])}"
    line = f'{rng.choice(HOSTS)} - - [{rng.choice(DATES)}] "{request}" {status} {size}'
    while rng.random() < 0.4:
        line = corrupt_line(line, rng)
    return line


def _add_duplicates(rows: list, rng: random.Random) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_access_lines(rng):
    valid_line = f'quiet - - [{DATES[0]}] "GET 0 HTTP/1.0" 0 0'
    rows = [
        (7 * i - 50, rng.choice(LOG_FILES), generate_log_line(rng)) for i in range(600)
    ]
    return rows + [
        (2**62, "clean.log", valid_line),
        (-(2**62), "clean.log", valid_line),
    ]


def _generate_request_archive(rng):
    def generate_timestamp():
        # DST starts on 10 March in the test session's time zone, skipping an hour.
        day = rng.choice([datetime(2024, 3, 10), datetime(2024, 3, rng.randint(1, 20))])
        jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        return day + timedelta(minutes=15 * rng.randrange(20)) + jitter

    rows = [
        (
            3 * i - 100,
            rng.choice(HOSTS),
            None if rng.random() < 0.05 else generate_timestamp(),
            rng.choice(URIS),
            rng.choice([200, 200, 404, 404, 500, 0, None]),
            rng.choice([0, rng.randrange(1000), 2**40, None]),
        )
        for i in range(900)
    ]
    return _add_duplicates(
        [*rows, (2**62, "once", generate_timestamp(), "/gone", 418, None)], rng
    )


def _generate_vector(rng):
    vector = [rng.uniform(-3, 3) for _ in range(rng.choice([0, 1, 3, 3, 3, 12, 20]))]
    if vector and rng.random() < 0.2:
        vector[rng.randrange(len(vector))] = rng.choice(
            [None, math.nan, math.inf, -math.inf]
        )
    return None if rng.random() < 0.05 else vector


def _generate_track_readings(rng):
    def generate_year():
        return rng.choice(
            [float(rng.randint(1950, 2010)), None, None, math.nan, -math.inf]
        )

    timestamps = [datetime(2024, 3, 9) + timedelta(minutes=17 * i) for i in range(300)]
    rows = [
        (
            rng.choice([0, rng.randrange(120)]),
            ts,
            generate_year(),
            _generate_vector(rng),
        )
        for ts in timestamps
    ]
    return _add_duplicates(rows, rng)


def _generate_song_lines(rng):
    def generate_line():
        x = [rng.gauss(20, 3), rng.gauss(0, 10), rng.gauss(0, 2)]
        year = int(1950 + 2 * x[0] - x[1] / 3 + x[1] * x[2] / 5 + rng.gauss(0, 3))
        fields = [
            str(year),
            *(rng.choice(["{:.3f}", " {:+.4e}\t"]).format(value) for value in x),
        ]
        if rng.random() < 0.15:
            fields[rng.randrange(4)] = rng.choice(BAD_NUMBERS)
        return ",".join(fields) + rng.choice(["", "", ",,"])

    lines = [
        "year,a,b,c",
        "",
        "1999",
        "1999,20,.5,1.,",
        *(generate_line() for _ in range(500)),
    ]
    return [
        (i, f"{i // 3 % 40}.csv", text) for i, text in enumerate(lines + lines[:30])
    ]


def _generate_sequence_entries(rng):
    amounts = [None, 0, -(2**31), 2**31 - 1, 5]
    rows = [
        (
            rng.choice([0, rng.randrange(150)]),
            pos,
            rng.choice(amounts),
            rng.choice(WORDS),
        )
        for pos in rng.sample(range(-(2**40), 2**40), 400)
    ]
    return _add_duplicates(rows, rng)


def _generate_short_lists(rng):
    def sample_or_none(values):
        return None if rng.random() < 0.1 else rng.choices(values, k=rng.randrange(5))

    return [
        (i, sample_or_none([None, 1, 2, 3]), sample_or_none(WORDS)) for i in range(200)
    ]


TABLE_GENERATORS = {
    "access_lines": _generate_access_lines,
    "request_archive": _generate_request_archive,
    "song_lines": _generate_song_lines,
    "wide_song_lines": _generate_song_lines,
    "track_readings": _generate_track_readings,
    "weight_sets": lambda rng: [
        (i, 1900 + i, _generate_vector(rng)) for i in range(20)
    ],
    "sequence_entries": _generate_sequence_entries,
    "short_lists": _generate_short_lists,
    "documents": lambda rng: list(enumerate(rng.choices(WORDS, k=100))),
}


def write_tables(spark, output_dir, empty: bool = False) -> str:
    """Write each input table to ``output_dir`` as three Parquet files, or with no rows if ``empty``."""
    for name, generate_rows in TABLE_GENERATORS.items():
        rows = [] if empty else generate_rows(random.Random(name))
        table(spark, name, rows).repartition(3).write.parquet(
            table_path(output_dir, name)
        )
    return str(output_dir)
