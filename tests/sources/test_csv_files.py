import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallylake.operators.frames import create_local_df
from tallylake.sources.csv_files import read_export, read_lines, write_export
from tests.comparison import values


def round_trip(df, export_dir) -> list[tuple]:
    write_export(df, str(export_dir))
    return values(read_export(df.sparkSession, str(export_dir), df.schema))


def test_export_round_trips_arbitrary_strings(spark, tmp_path):
    rng = random.Random(1)
    alphabet = 'a ,"\\\n\r\t#\0đ\U0001f95b\ufeff\u2028'
    texts = [None, "", " ", "null", '""', "\\N", "x" * 100_000]
    texts += [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 6))) for _ in range(2000)
    ]
    rows = [(text, rng.choice(texts)) for text in texts] + [(None, None), ("", "")]
    df = create_local_df(spark, rows, "name string, address string")

    assert round_trip(df, tmp_path) == values(df)


def test_export_round_trips_all_column_types(spark, tmp_path, set_option):
    set_option("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamp = datetime(2025, 1, 1, 0, 0, 0, 1, tzinfo=UTC)
    df = create_local_df(
        spark,
        [
            (
                Decimal("9999999999999999.99"),
                timestamp,
                date(1, 1, 1),
                True,
                ["a,b", '"'],
            ),
            [None] * 5,
        ],
        "amount decimal(18,2), at timestamp, day date, flag boolean, errors array<string>",
    )
    assert round_trip(df, tmp_path) == values(df)


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    round_trip(spark.range(5), tmp_path)
    assert round_trip(spark.range(1), tmp_path) == [(0,)]

    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_export(spark.range(1), str(tmp_path))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", 2000)
    lines = ["head", "", *(f"line {line_number}" for line_number in range(3, 2000))]
    (tmp_path / "a b+c.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    (tmp_path / "other.txt").write_text("no export")

    assert values(read_lines(spark, str(tmp_path)).drop("delivered_at")) == [
        ("a b+c.csv", line_number, text)
        for line_number, text in enumerate(lines, start=1)
    ]
