"""Tests for loading a directory of invoice exports into silver. All invoices are synthetic."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tallylake.feeds.invoice_files import landed_lines_table, subsidiary_folder_load
from tallylake.feeds.invoices import EXPORT_COLUMNS, rejected_lines_table
from tallylake.sources.keyed_table import KeyedTable
from tests.books import make_export_line
from tests.comparison import expected_rows, collect_rows, values
from tests.faults import crashing


def at(day: int) -> datetime:
    return datetime(2025, 6, day, tzinfo=UTC)


def write_invoice_file(path: Path, day: int, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "\r\n".join([",".join(EXPORT_COLUMNS), *lines]), encoding="utf-8-sig"
    )
    os.utime(path, (0, at(day).timestamp()))


def test_line_counts_reconcile_across_reruns_and_crash_recovery(books, tmp_path):
    export_dir = tmp_path / "exports"
    invalid_lines = [
        "",
        "too,few",
        make_export_line("N3", "much"),
        make_export_line("N4", 1, "31/02/2025"),
    ]
    write_invoice_file(
        export_dir / "a b.csv",
        1,
        make_export_line("N1", 10),
        *[make_export_line("N2", 20)] * 2,
        *invalid_lines
    )
    with crashing(KeyedTable, "upsert"), pytest.raises(Exception, match="Crash"):
        books.run(subsidiary_folder_load, export_dir=str(export_dir))
    write_invoice_file(
        export_dir / "corrected.csv", 2, make_export_line("N1", 11, "01/04/2025")
    )
    write_invoice_file(export_dir / "empty.csv", 3)

    march, april = date(2025, 3, 10), date(2025, 4, 1)
    expected = [
        ("a b.csv", at(1), 7, 1, 1, 2, 2, 1, 20, march, march),
        ("corrected.csv", at(2), 1, 0, 0, 0, 0, 1, 11, april, april),
        ("empty.csv", at(3), 0, 0, 0, 0, 0, 0, 0, None, None),
    ]
    assert (
        values(books.run(subsidiary_folder_load, export_dir=str(export_dir)))
        == expected
    )
    assert values(rejected_lines_table(books.lake()).read(), "line_no") == [
        (6,),
        (7,),
        (8,),
    ]

    files_before = set(books.store_dir.rglob("*.parquet"))
    books.run(subsidiary_folder_load, export_dir=str(export_dir))
    assert set(books.store_dir.rglob("*.parquet")) == files_before

    books.add(
        "invoice_csv_lines", collect_rows(landed_lines_table(books.lake()).read())
    )
    assert values(books.run_once(subsidiary_folder_load)) == expected


def test_sample_load_summary_matches_silver_invoices(spark, sample):
    invoices = expected_rows("silver_subsidiary_invoices", sample)
    for summary in collect_rows(subsidiary_folder_load(spark, sample)):
        amounts = [
            row["amount_vnd"]
            for row in invoices
            if row["file_name"] == summary["file_name"]
        ]
        assert (summary["kept_lines"], summary["kept_amount_vnd"]) == (
            len(amounts),
            sum(amounts),
        )
        assert summary["replaced_lines"] >= 0
