"""Tests for the invoice, FX rate and budget feed publishers. All test data is synthetic."""

import csv
import json
import os
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.parquet as pq

from tallylake.feeds.budget_sheet import budget_sheet_clean, budget_sheet_publish
from tallylake.feeds.fx import fx_rate_publish
from tallylake.feeds.invoices import (
    EXPORT_COLUMNS,
    NUMERIC_COLUMNS,
    invoice_csv_publish,
)
from tallylake.sources.endpoints import Endpoint
from tallylake.sources.topics import BUDGET_PLAN, FX_RATES
from tests.comparison import values


def at(hour: int) -> datetime:
    return datetime(2025, 6, 30, hour, tzinfo=UTC)


def test_invoice_messages_match_python_csv_parser(spark, sample):
    expected = {}
    for row in pq.read_table(f"{sample}/invoice_csv_lines.parquet").to_pylist():
        try:
            (fields,) = csv.reader([row["line_text"]], strict=True)
            record = dict(zip(EXPORT_COLUMNS, fields, strict=True))
        except (csv.Error, ValueError):
            continue
        for column in NUMERIC_COLUMNS:
            if re.fullmatch(r"-?[0-9]{1,14}(\.[0-9]{1,4})?", record[column]):
                record[column] = Decimal(record[column])
        if row["line_no"] > 1:
            expected[row["file_name"], row["line_no"]] = record | {
                "_source": "CSV_EXPORT",
                "_file": row["file_name"],
                "_topic": "erp.subsidiary_invoices",
                "_ingested_at": f"{row['delivered_at']:%Y-%m-%dT%H:%M:%S.%fZ}",
            }

    messages = values(
        invoice_csv_publish(spark, sample), "file_name", "line_no", "message_value"
    )
    actual = {
        (file_name, line_no): json.loads(payload, parse_float=Decimal)
        for file_name, line_no, payload in messages
    }
    assert actual == expected


def test_invoice_publish_filters_by_date_and_quarantines_malformed_lines(
    books, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    invoice_line = 'N1,,,"milk, ""fresh""",,,,,12.5,n/a,,,,S1,,'
    for file_name, day in (("today.csv", 30), ("yesterday.csv", 29)):
        content = "\n".join([",".join(EXPORT_COLUMNS), invoice_line, "", "too,few"])
        (export_dir / file_name).write_text(content, encoding="utf-8-sig")
        os.utime(export_dir / file_name, (0, at(23).replace(day=day).timestamp()))
    sink = Endpoint("json", {"path": str(tmp_path / "sink")})
    today = date(2025, 6, 30)

    books.run(
        invoice_csv_publish,
        export_dir=str(export_dir),
        from_day=today,
        to_day=today,
        sink=sink,
    )

    ((key, value),) = values(sink.read(books.spark), "key", "value")
    assert key == "S1_N1"
    expected_fields = {
        "dien_giai": 'milk, "fresh"',
        "so_tien": 12.5,
        "thue_gtgt": "n/a",
        "ty_gia": "",
    }
    assert expected_fields.items() <= json.loads(value).items()
    quarantine_df = books.spark.read.parquet(
        books.lake().path("quarantine", "invoice_csv_lines")
    )
    assert values(quarantine_df, "file_name", "line_no") == [("today.csv", 4)]


def test_fx_publish_is_idempotent_and_matches_topic_schema(books):
    rates = {"VND": 25_000, "EUR": 0.8, "JPY": 0, "SGD": "n/a"}
    responses = [
        json.dumps({"result": "success", "conversion_rates": rates}),
        "<html>",
        None,
    ]
    polls = [
        {"poll_id": n, "polled_at": at(9), "response": r}
        for n, r in enumerate(responses)
    ]
    books.add("fx_polls", polls)

    assert values(books.run(fx_rate_publish), "message_key", "bank_buying_rate") == [
        ("FX_EUR_20250630_09", 31_000),
        ("FX_USD_20250630_09", 24_875),
    ]
    assert books.run(fx_rate_publish).isEmpty()

    lake = books.lake()
    published = values(lake.outbox(FX_RATES.name).read(books.spark), "value")
    books.send(FX_RATES, *(payload for (payload,) in published))
    assert values(
        lake.changes(FX_RATES), "quote_currency", "vnd_per_unit", "rate_time"
    ) == [
        ("EUR", 31_250, "09:00:00"),
        ("USD", 25_000, "09:00:00"),
    ]
    quarantine_df = books.spark.read.parquet(lake.path("quarantine", "fx_polls"))
    assert values(quarantine_df, "poll_id") == [(1,), (2,)]


def add_budget_snapshot(books, hour: int, *rows: dict) -> None:
    snapshot_key = {"sheet_id": "S", "polled_at": at(hour)}
    books.add(
        "budget_sheet",
        [{**snapshot_key, "row_no": n, **row} for n, row in enumerate(rows)],
    )


def test_budget_clean_trims_casts_and_fills_defaults(books):
    add_budget_snapshot(
        books,
        1,
        {
            "budget_id": " B1\t",
            "budget_amount": "1.250.000",
            "budget_month": "3",
            "currency": "",
        },
        {"budget_id": "B2", "budget_amount": "about 5", "budget_month": "March"},
        {"budget_id": " ", "budget_amount": "1"},
    )
    cleaned_df = books.run(budget_sheet_clean)
    assert values(
        cleaned_df, "budget_id", "budget_amount", "month", "currency", "status"
    ) == [
        ("B1", 1_250_000, 3, "", ""),
        ("B2", 0, 6, "VND", ""),
    ]


def test_budget_publish_skips_unchanged_snapshots_across_runs(books):
    first_row = {"budget_id": "B1", "budget_amount": "1000"}
    second_row = {"budget_id": "B2"}
    add_budget_snapshot(books, 1, first_row, second_row)
    books.run(budget_sheet_publish)
    add_budget_snapshot(
        books,
        2,
        {**first_row, "budget_amount": "1,000", "department": "Sales"},
        {},
        second_row,
    )
    add_budget_snapshot(books, 3, second_row, first_row)

    assert set(values(books.run(budget_sheet_publish), "polled_at")) == {(at(3),)}
    outbox_df = books.lake().outbox(BUDGET_PLAN.name).read(books.spark)
    assert values(outbox_df, "key") == [("B1",), ("B1",), ("B2",), ("B2",)]
