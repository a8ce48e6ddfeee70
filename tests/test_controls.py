"""Tests for accounting controls and open-item processing, using small datasets."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql.types import StructType

from tallylake.controls.balancing import double_entry_check, header_line_reconciliation
from tallylake.controls.constraints import fiscal_period_check, ledger_posting_rules
from tallylake.controls.documents import duplicate_postings, reversal_chains
from tallylake.monitoring.lineage import lineage_upstream
from tallylake.open_items.register import (
    REGISTERED_FIELDS,
    filter_candidates,
    receivables_insert_if_absent,
    register_invoices,
)
from tallylake.open_items.settlement import settle_open_items
from tallylake.sources.endpoints import Endpoint
from tallylake.sources.inputs import input_schema
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.sources.topics import HEADERS, LINES, RECEIVABLES
from tests.books import day, header, line, to_epoch_micros, make_receivable
from tests.comparison import assert_matches_definition, values


def test_detects_one_cent_imbalance_and_missing_header_or_lines(books):
    books.send(
        HEADERS, header(txn_id="sound"), header(txn_id="off"), header(txn_id="bare")
    )
    books.send(
        LINES,
        line(gl_id=1, txn_id="sound", debit_credit="D"),
        line(gl_id=2, txn_id="sound"),
        line(gl_id=3, txn_id="off", debit_credit="D", amount=100.01),
        line(gl_id=4, txn_id="off"),
        line(gl_id=5, txn_id="orphan", debit_credit="X"),
    )
    unbalanced_df = books.run(double_entry_check)
    assert values(unbalanced_df, "txn_id", "difference") == [("off", Decimal("0.01"))]
    assert values(books.run(header_line_reconciliation), "txn_id", "finding") == [
        ("bare", "NO_LINES"),
        ("off", "TOTAL_MISMATCH"),
        ("orphan", "NO_HEADER"),
    ]


def test_closing_periods_are_valid_only_in_december(books):
    year_end = day("2025-12-31")
    books.send(
        HEADERS,
        header(txn_id="closing", posting_date=year_end, fiscal_period=16),
        header(txn_id="beyond", posting_date=year_end, fiscal_period=17),
        header(txn_id="march", fiscal_period=13),
    )
    assert values(books.run(fiscal_period_check), "txn_id", "finding") == [
        ("beyond", "PERIOD_OUT_OF_RANGE"),
        ("march", "PERIOD_MISMATCH"),
    ]


def test_duplicates_pair_with_previous_posting_within_one_day_inclusive(books):
    entry_times = {
        "a": "2025-03-01",
        "b": "2025-03-02",
        "c": "2025-03-03T00:00:00.000001",
    }
    duplicates = [
        header(txn_id=key, reference="R", entry_date=to_epoch_micros(ts))
        for key, ts in entry_times.items()
    ]
    books.send(HEADERS, *duplicates)

    assert values(books.run(duplicate_postings)) == [
        ("b", "SAME_CONTENT", "a", 86_400),
        ("b", "SAME_NUMBER", "a", 86_400),
        ("c", "SAME_NUMBER", "b", 86_400),
    ]


def test_reversal_chains_are_classified_as_resolved_dangling_or_cyclic(books):
    reversals = {"a": None, "b": "a", "c": "b", "d": "lost", "e": "d", "f": "f"}
    headers = [
        header(txn_id=key, doc_number=key, reversal_doc=doc)
        for key, doc in reversals.items()
    ]
    books.send(HEADERS, *headers)

    assert values(books.run(reversal_chains)) == [
        ("b", "RESOLVED", "a", 1, True),
        ("c", "RESOLVED", "a", 2, False),
        ("d", "DANGLING", None, None, None),
        ("e", "DANGLING", None, None, None),
        ("f", "CYCLE", None, None, None),
    ]


def test_payments_are_applied_once_and_reversed_when_voided(books):
    payment = {"account_id": "131", "customer_id": "K1", "assignment": "I1"}
    books.send(RECEIVABLES, make_receivable(ar_id=1), make_receivable(ar_id=2))
    books.send(
        HEADERS, header(txn_id="T1", doc_type="DZ"), header(txn_id="T2", doc_type="DZ")
    )
    books.send(
        LINES,
        line(amount=60, **payment),
        line(gl_id=2, txn_id="T2", amount=40, **payment),
    )
    columns = ("item_id", "settled_amount", "new_status", "cleared_date")

    assert values(books.run(settle_open_items), *columns) == [
        (1, 100, "PAID", date(2025, 3, 10)),
        (2, 0, "OPEN", None),
    ]
    books.send(HEADERS, header(txn_id="T2", doc_type="DZ", status="VOID"))
    assert values(books.run(settle_open_items), *columns)[0] == (1, 60, "PARTIAL", None)


def test_register_keeps_first_record_per_invoice_number(books):
    path = str(books.store_dir / "register")

    def update_register() -> tuple[int, int]:
        candidates_df = filter_candidates(
            books.lake().changes(RECEIVABLES, *REGISTERED_FIELDS)
        )
        return register_invoices(candidates_df, KeyPartitionedTable(books.spark, path))

    books.send(
        RECEIVABLES,
        make_receivable(ar_id=1),
        make_receivable(ar_id=2),
        make_receivable(ar_id=3, op="u"),
    )
    assert update_register() == (1, 1)
    books.send(
        RECEIVABLES, *(make_receivable(ar_id=key, invoice_no=None) for key in (4, 5))
    )
    assert update_register() == (2, 2)
    assert values(books.spark.read.parquet(path), "ar_id") == [(1,), (4,), (5,)]


def test_register_from_overlapping_date_ranges_matches_full_load(spark, books, sample):
    load = partial(receivables_insert_if_absent, spark, sample, books.settings())
    partial_count = load(to_day=date(2024, 9, 30)).count()
    register_df = load(from_day=date(2024, 9, 1))

    assert 0 < partial_count < register_df.count()
    assert_matches_definition(register_df, "receivables_insert_if_absent", sample)


def test_model_lineage_follows_declared_dependencies_and_sql_references(books):
    models = [
        {"node_id": "report", "depends_on": ["base", None]},
        {
            "node_id": "base",
            "depends_on": ["report"],
            "model_sql": "silver_source('x')",
        },
        {"node_id": "other", "depends_on": ["base"]},
    ]
    books.add(
        "model_manifest", [{**model, "resource_type": "model"} for model in models]
    )

    assert values(books.run(lineage_upstream, model_id="report")) == [
        ("report", "base", "model", 1),
        ("report", "source.silver.x", "missing", 2),
    ]


def test_chart_of_accounts_can_be_read_from_external_source(books, tmp_path):
    columns = StructType.fromDDL(input_schema("chart_of_accounts")).names
    inactive = {"account_id": "5111", "is_active": "false"}
    path = tmp_path / "chart.csv"
    path.write_text(
        f"{','.join(columns)}\n{','.join(inactive.get(name, '') for name in columns)}"
    )
    sources = {
        "chart_of_accounts": Endpoint("csv", {"path": str(path), "header": "true"})
    }
    books.send(LINES, line(gl_id=1), line(gl_id=2, account_id="9999"))

    assert values(books.run(ledger_posting_rules, books.settings(sources=sources))) == [
        (1, "INACTIVE_ACCOUNT", "5111"),
        (2, "UNKNOWN_ACCOUNT", "9999"),
    ]
