"""Tests for persisted silver loads: incremental runs, late data, recovery and partial failures."""

import logging
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import pytest

from tallylake.operators.rules import Rule
from tallylake.quality.drift import silver_drift
from tallylake.quality.quarantine import quarantine_transactions
from tallylake.quality.release import quarantine_release
from tallylake.quality.summaries import dq_error_breakdown
from tallylake.silver import load
from tallylake.silver.jobs import (
    silver_batch_run,
    silver_budget_plan,
    silver_transactions,
)
from tallylake.silver.read import live_rows, quarantine
from tallylake.silver.tables import GENERAL_LEDGER, TRANSACTIONS
from tallylake.sources import keyed_table
from tallylake.sources.folders import Folders
from tallylake.sources.keyed_table import KeyedTable
from tallylake.sources.tables import append
from tallylake.sources.topics import BUDGET_PLAN, HEADERS, LINES
from tests.books import day, deletion, header, line
from tests.comparison import values
from tests.faults import Crash, crashing


def test_incremental_loads_keep_latest_valid_state_per_key(books):
    books.send(
        HEADERS,
        header(txn_id="older comes late", at=2, reference="new"),
        header(txn_id="deleted", at=1, reference="kept"),
        deletion(2, txn_id="insert comes late"),
        deletion(1, txn_id="revived"),
        header(txn_id="update rejected", at=1, reference="kept"),
    )
    books.run(silver_transactions)
    books.send(
        HEADERS,
        header(txn_id="older comes late", at=1, reference="old"),
        deletion(2, txn_id="deleted"),
        header(txn_id="insert comes late", at=1, reference="filled in"),
        header(txn_id="revived", at=2, reference="new"),
        header(txn_id="update rejected", at=2, currency="XYZ"),
    )

    assert values(
        books.run(silver_transactions), "txn_id", "reference", "_is_deleted"
    ) == [
        ("deleted", "kept", True),
        ("insert comes late", "filled in", True),
        ("older comes late", "new", False),
        ("revived", "new", False),
        ("update rejected", "kept", False),
    ]
    assert values(books.run(silver_drift)) == [
        ("transactions", "update rejected", "INVALID_CURRENCY", "STALE")
    ]


def test_load_partitions_by_month_adds_dq_flags_and_is_idempotent(books):
    books.send(HEADERS, header())
    books.run(silver_transactions)
    files = set(books.store_dir.rglob("*.parquet"))
    books.run(silver_transactions)

    assert set(books.store_dir.rglob("*.parquet")) == files
    assert (
        books.store_dir / "silver/silver_transactions/posting_month=2025-03"
    ).is_dir()
    silver_df = load.silver_table(books.lake(), TRANSACTIONS).read()
    audit_values = values(
        silver_df, "dq_amount_zero", "dq_is_clean", "_silver_loaded_at"
    )
    assert audit_values == [(False, True, books.lake().now)]


def test_updated_budget_line_appears_only_in_new_month(books):
    books.send(BUDGET_PLAN, {"budget_id": "B1", "month": None})
    books.send(BUDGET_PLAN, {"budget_id": "B1", "month": 2})
    result = books.run(silver_budget_plan, books.settings(max_batch_files=1))

    assert values(result, "budget_id", "month") == [("B1", 2)]


def write_backlog_files(books) -> list[tuple]:
    """Write three bronze files with overlapping keys and return the expected silver rows."""
    books.send(
        HEADERS,
        header(txn_id="T1", at=1),
        header(txn_id="T2", at=1),
        header(status=None),
    )
    books.send(HEADERS, header(txn_id="T1", at=3, posting_date=day("2025-04-02")))
    books.send(
        HEADERS,
        header(txn_id="T1", at=2),
        deletion(2, txn_id="T2"),
        header(txn_id="T3"),
    )
    return [("T1", "2025-04", False), ("T2", "2025-03", True), ("T3", "2025-03", False)]


@pytest.mark.parametrize("limit", ["max_batch_files", "max_batch_bytes"])
def test_multi_batch_initial_load_avoids_rewrite_and_join(books, monkeypatch, limit):
    monkeypatch.setattr(load, "KeyedTable", partial(KeyedTable, full_bytes=0))
    expected = write_backlog_files(books)
    with crashing(Folders, "rewrite"), crashing(keyed_table, "lookup"):
        result = books.run(silver_transactions, books.settings(**{limit: 1}))

    assert values(result, "txn_id", "posting_month", "_is_deleted") == expected
    table = load.silver_table(books.lake(), TRANSACTIONS)
    assert table.folders.sizes().count() == 3
    assert keyed_table.PART_COLUMN not in table.read().columns


def test_large_initial_load_recovers_from_crash_after_write_without_duplicates(
    books, monkeypatch
):
    monkeypatch.setattr(load, "KeyedTable", partial(KeyedTable, full_bytes=0))
    expected = write_backlog_files(books)
    crash_after_write = crashing(
        Folders, "mark_done", lambda folders, name: name.startswith("run-")
    )
    with crash_after_write, pytest.raises(Crash):
        load.load_table(books.lake(max_batch_files=1), TRANSACTIONS)
    result = books.run(silver_transactions, books.settings(max_batch_files=1))

    assert values(result, "txn_id", "posting_month", "_is_deleted") == expected


def test_replayed_batch_and_duplicate_rows_are_quarantined_and_counted_once(books):
    rows = books.send(
        HEADERS, header(), header(status=None), None, deletion(1, txn_id="T2")
    )
    with crashing(KeyedTable, "upsert"), pytest.raises(Exception, match="Crash"):
        books.run(silver_transactions)
    books.add(HEADERS.table, [{**row, "ingested_at": books.lake().now} for row in rows])
    books.send(HEADERS, header(status=None), ingested_at=books.lake().now)

    assert values(
        books.run(quarantine_transactions), "kafka_offset", "_error_type"
    ) == [
        (1, "INVALID_STATUS"),
        (2, "MALFORMED_JSON"),
        (4, "INVALID_STATUS"),
    ]
    report = books.run(silver_batch_run).filter("status <> 'SKIPPED'")
    assert values(report) == [("silver_transactions", "OK", 5, 1, 2, 1, 1, 2, 1)]


def test_rule_can_be_added_to_existing_table(books):
    books.send(HEADERS, header(txn_id="T1"), header(txn_id="T2"), header(status=None))
    load.load_table(books.lake(), TRANSACTIONS)
    max_debit_rule = Rule(
        "TOO_LARGE", "total_debit", "dq_too_large", "total_debit > 1000"
    )
    stricter_table = replace(TRANSACTIONS, rules=(*TRANSACTIONS.rules, max_debit_rule))
    books.send(HEADERS, header(txn_id="T2"), header(txn_id="T3", total_debit=5000))
    load.load_table(books.lake(), stricter_table)

    silver_df = load.silver_table(books.lake(), stricter_table).read()
    assert values(silver_df, "txn_id", "dq_too_large") == [("T1", None), ("T2", False)]
    assert values(
        quarantine(books.lake(), stricter_table), "_error_type", "dq_too_large"
    ) == [
        ("INVALID_STATUS", None),
        ("TOO_LARGE", True),
    ]


def test_batch_run_skips_missing_and_empty_tables_and_isolates_failures(books, caplog):
    books.send(HEADERS, header(), header(status=None))
    books.add("ar_bronze", [])
    books.spoil("general_ledger_bronze")
    with caplog.at_level(logging.INFO, "tallylake"):
        statuses = dict(values(books.run(silver_batch_run), "table_name", "status"))

    assert statuses.pop("silver_transactions") == "OK"
    assert statuses.pop("silver_general_ledger") == "FAILED"
    assert set(statuses.values()) == {"SKIPPED"}
    assert "2 in, 1 clean, 1 quarantined, 0 deleted" in caplog.text
    assert "1 ok, 6 skipped, 1 failed" in caplog.text


def test_quarantined_rows_without_error_type_count_as_unknown(spark, books):
    append(spark.range(2), load.quarantine_table(books.lake(), TRANSACTIONS).path)
    assert values(books.run(dq_error_breakdown)) == [
        ("transactions", "UNKNOWN", 2, 100.0, 1)
    ]


def test_quarantined_messages_are_released_once_after_becoming_valid(books):
    books.add("chart_of_accounts", [{"account_id": "112", "allows_cost_center": False}])
    books.send(
        HEADERS,
        header(posting_date=day("2025-07-15")),
        header(txn_id="T2", status=None),
    )
    books.send(
        LINES,
        line(gl_id=1, account_id="112", cost_center=None),
        line(gl_id=2, account_id="112", cost_center=None, amount=0),
        line(gl_id=3, cost_center=None),
    )
    columns = ("record_key", "former_error")
    assert values(books.run(quarantine_release), *columns) == [
        ("1", "MISSING_COST_CENTER")
    ]

    august_settings = books.settings(clock=datetime(2025, 8, 1, tzinfo=UTC))
    assert values(books.run(quarantine_release, august_settings), *columns) == [
        ("T1", "FUTURE_POSTING_DATE")
    ]
    assert values(live_rows(books.lake(), TRANSACTIONS, "txn_id")) == [("T1",)]
    assert values(live_rows(books.lake(), GENERAL_LEDGER, "gl_id")) == [(1,)]
