"""Tests that streaming jobs match a full batch run regardless of how their input arrives."""

from itertools import count

import pytest

from tallylake.controls.balancing import header_line_reconciliation
from tallylake.jobs import all_jobs
from tallylake.sources.topics import HEADERS, LINES
from tallylake.streaming.ingest import (
    archive_source,
    bronze_ingest_stream,
    bronze_path,
    ingest,
)
from tallylake.streaming.ledger_stream import stream_account_totals
from tallylake.streaming.mirror import update_mirror
from tests.books import deletion, header, line
from tests.comparison import assert_matches_definition, get_physical_plan, values
from tests.rough_input import add_corrupted_sample


def test_control_findings_match_between_mirror_and_bronze(books, data_dir):
    add_corrupted_sample(books, data_dir / "sf0.001", files=2)
    settings = books.settings(from_mirror=True)
    with pytest.raises(FileNotFoundError, match="source_mirror_load"):
        books.run(header_line_reconciliation, settings)
    for topic in (HEADERS, LINES):
        update_mirror(books.lake(max_batch_files=1), topic)

    findings = books.run(header_line_reconciliation, settings)
    assert "from_json" not in get_physical_plan(findings)
    assert_matches_definition(findings, "header_line_reconciliation", books.input_dir)


def test_account_totals_reflect_reassigned_line_and_drop_empty_groups(books):
    books.send(LINES, line(gl_id=1, cost_center="A"), line(gl_id=2, cost_center="B"))
    books.run(stream_account_totals)
    books.send(
        LINES,
        line(gl_id=1, cost_center=None, amount=7, at=2000),
        deletion(2000, gl_id=2),
    )

    assert values(books.run(stream_account_totals)) == [("5111", None, 1, 0, 7)]


def test_ingestion_writes_rows_exactly_once_and_output_is_readable_downstream(
    spark, books
):
    rows = books.send(HEADERS, header(), None)
    books.send(LINES, "đ")
    books.run(bronze_ingest_stream)
    books.add(HEADERS.table, rows)

    assert values(
        books.run(bronze_ingest_stream), "topic", "row_count", "null_payloads"
    ) == [
        ("erp.general_ledger", 1, 0),
        ("erp.transactions", 4, 2),
    ]

    # Simulate a partially written file that ingestion has not committed.
    bronze_dir = books.store_dir / "bronze"
    (bronze_dir / "transactions_bronze.parquet/part-9.parquet").write_bytes(
        bytes(100_000)
    )
    preview = all_jobs()["table_preview"](spark, str(bronze_dir))
    assert values(preview, "txn_id") == [("T1",)]


def test_topic_startup_or_runtime_failure_does_not_stop_other_topics(spark, books):
    books.send(HEADERS, header())
    books.spoil(LINES.table)
    source, topics = archive_source(books.lake())
    bronze_dir, checkpoint_dir = (
        str(books.store_dir / name) for name in ("bronze", "checkpoints")
    )

    failures = ingest(
        source, [*topics, "no.such.topic"], bronze_dir, checkpoint_dir, interval=None
    )
    assert failures.keys() == {LINES.name, "no.such.topic"}
    assert spark.read.parquet(bronze_path(bronze_dir, HEADERS.name)).count() == 1

    with pytest.raises(RuntimeError, match="No topic"):
        ingest(source, ["no.such.topic"], bronze_dir, checkpoint_dir)
