import csv
import io
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pytest

from tallylake.functions import times
from tallylake.functions.text import csv_fields, plain_decimal


def test_csv_fields_round_trip(apply):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\\đ\U0001f95b', k=rng.randrange(5)))
            for _ in range(3)
        ]
        for _ in range(500)
    ]
    records.append(['"' * 100_000, "x" * 100_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    assert (
        apply(partial(csv_fields, width=3), buffer.getvalue().splitlines()) == records
    )


def test_csv_fields_returns_null_for_malformed_lines(apply):
    lines = ["a,b", "a,b,c,d", 'a,"b,c', 'a,b"b,c', 'a,"b"b,c', 'a, "b",c', ""]
    assert apply(partial(csv_fields, width=3), lines) == [None] * len(lines)


def test_plain_decimal_parses_only_strict_format(apply):
    assert apply(plain_decimal, ["-12.5", "007"]) == [Decimal("-12.5"), 7]
    invalid = [
        "+1",
        "1.",
        ".5",
        "1e3",
        " 1",
        "1\n",
        "1,000",
        "1.23456",
        "1" * 15,
        "١",
        "",
        None,
    ]
    assert apply(plain_decimal, invalid) == [None] * len(invalid)


def test_parse_date_requires_valid_date_and_exact_format(apply):
    texts = [
        "29/02/2024",
        "29/02/2025",
        "1/02/2024",
        "01/02/2024 ",
        "01/02/0000",
        "2024-02-01",
    ]
    parsed = apply(partial(times.parse_date, pattern="dd/MM/yyyy"), texts)
    assert parsed == [date(2024, 2, 29), *[None] * 5]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/New_York"])
def test_time_functions_use_utc_regardless_of_session_time_zone(
    apply, set_option, zone
):
    set_option("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        datetime(2024, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 50, tzinfo=UTC),
    ]
    iso_strings = [f"{ts:%Y-%m-%dT%H:%M:%S.%f}" for ts in timestamps]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]

    assert apply(times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply(times.utc_hour, timestamps, "timestamp") == hours
    assert apply(times.iso_text, timestamps, "timestamp") == iso_strings
    assert apply(times.parse_utc_time, [*iso_strings, "2024-13-01T00:00:00"]) == [
        *timestamps,
        None,
    ]


def test_weeks_start_on_monday(apply):
    dates = [date(2025, 6, 29), date(2025, 6, 30)]
    assert apply(times.week_start, dates, "date") == [
        date(2025, 6, 23),
        date(2025, 6, 30),
    ]
