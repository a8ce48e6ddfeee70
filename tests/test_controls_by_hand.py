"""Tests for controls with hand-computed results, covering ties, nulls, boundaries and deletes."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tallylake.controls.amounts import (
    due_date_check,
    ledger_amount_outliers,
    posting_rate_check,
)
from tallylake.controls.balancing import subledger_reconciliation
from tallylake.controls.constraints import referential_integrity, uniqueness_violations
from tallylake.controls.documents import document_change_audit
from tallylake.monitoring.ingestion import offset_gap_audit
from tallylake.quality.quarantine import quarantine_open_items
from tallylake.quality.summaries import dq_rule_summary, quarantine_resolution
from tallylake.sources.topics import (
    CUSTOMERS,
    FX_RATES,
    HEADERS,
    LINES,
    PAYABLES,
    RECEIVABLES,
)
from tests.books import (
    SENT_AT,
    make_customer,
    deletion,
    header,
    line,
    to_epoch_micros,
    make_payable,
    make_fx_quote,
    make_receivable,
)
from tests.comparison import values

HOUR_MS = 3_600_000


def test_foreign_keys_must_match_non_deleted_parent(books):
    books.add("chart_of_accounts", [{"account_id": "5111", "is_active": False}])
    books.add("plants", [{"plant_id": "P1"}])
    books.send(HEADERS, header(), header(txn_id="gone"), deletion(2000, txn_id="gone"))
    books.send(CUSTOMERS, make_customer(is_active=False))
    books.send(
        LINES,
        line(gl_id=1, cost_center=None, customer_id="K1", plant="P1"),
        line(gl_id=2, cost_center="", txn_id="gone", vendor_id="K1"),
        line(gl_id=3, account_id="none"),
        deletion(2000, gl_id=3),
    )
    books.send(RECEIVABLES, make_receivable(customer_id="k1", txn_id="T1"))
    books.send(PAYABLES, make_payable(vendor_id=None, plant="P1 "))

    assert values(books.run_once(referential_integrity)) == [
        ("accounts_payable", 1, "plant", "P1 "),
        ("accounts_receivable", 1, "customer_id", "k1"),
        ("general_ledger", 2, "cost_center", ""),
        ("general_ledger", 2, "txn_id", "gone"),
        ("general_ledger", 2, "vendor_id", "K1"),
    ]


def test_uniqueness_is_checked_per_table_on_current_records(books):
    numbered_lines = [line(gl_id=key, line_item=1) for key in (9, 9, 10, 4, 5)]
    books.send(
        LINES, *numbered_lines, deletion(2000, gl_id=4), line(gl_id=1), line(gl_id=2)
    )
    books.send(
        RECEIVABLES, make_receivable(), make_receivable(ar_id=2, invoice_no="i1")
    )
    books.send(PAYABLES, make_payable(), make_payable(ap_id=2))

    assert values(books.run_once(uniqueness_violations)) == [
        ("accounts_payable", "I1", None, 2, 1, 2),
        ("general_ledger", "T1", 1, 3, 5, 10),
    ]


def test_due_date_check_uses_current_partner_payment_terms(books):
    terms = {"K1": "NET45", "K2": "net45"}
    books.send(CUSTOMERS, make_customer(payment_terms="NET15", at=1))
    books.send(
        CUSTOMERS,
        *(make_customer(customer_id=key, payment_terms=terms[key]) for key in terms),
    )
    books.send(
        RECEIVABLES,
        make_receivable(),
        make_receivable(ar_id=2, customer_id="K2", due_date=None),
    )
    books.send(PAYABLES, make_payable(vendor_id="K1", invoice_date=None))

    assert values(books.run_once(due_date_check)) == [
        ("AP", 1, "K1", None, 30, None, date(2025, 4, 9), None),
        ("AR", 1, "K1", "NET45", 45, date(2025, 4, 24), date(2025, 4, 9), -15),
        ("AR", 2, "K2", "net45", 30, date(2025, 4, 9), None, None),
    ]


def test_control_accounts_reconcile_with_invoices_by_partner_and_currency(books):
    books.send(HEADERS, header(), header(txn_id="draft", status="DRAFT"))
    receivable_fields = {"account_id": "131", "customer_id": "K1"}
    books.send(
        LINES,
        line(gl_id=1, debit_credit="D", **receivable_fields),
        line(gl_id=2, amount=30, **receivable_fields),
        line(gl_id=3, txn_id="draft", **receivable_fields),
        line(gl_id=4, debit_credit="d", **receivable_fields),
        line(gl_id=5, account_id="331", amount=8),
    )
    books.send(RECEIVABLES, make_receivable(paid_amount=30, status="PAID"))
    books.send(PAYABLES, make_payable(currency=None, paid_amount=None))

    assert values(books.run_once(subledger_reconciliation)) == [
        ("AP", "UNKNOWN", "VND", 8, 0, 8, False),
        ("AP", "V1", "UNKNOWN", 0, 100, -100, False),
        ("AR", "K1", "VND", 70, 70, 0, True),
    ]


def test_change_audit_compares_consecutive_versions_by_source_time(books):
    rows = books.send(
        HEADERS,
        header(at=3, total_debit=5, currency=None),
        header(at=None, status="DRAFT"),
        header(at=2),
        header(at=2, reference="not audited"),
        deletion(4, txn_id="T1"),
        deletion(5, txn_id="T1"),
        header(at=6),
    )
    books.add(HEADERS.table, rows)

    audit_df = books.run_once(document_change_audit)
    assert values(
        audit_df, "kafka_offset", "action", "changed_fields", "was_posted"
    ) == [
        (0, "EDITED", ["currency", "total_debit"], True),
        (2, "EDITED", ["status"], False),
        (4, "DELETED", [], True),
        (6, "RESTORED", [], False),
    ]


def test_posting_rate_is_compared_with_latest_valid_quote_as_of_entry_time(books):
    noon = "2025-03-10T12:00:00"
    quotes = [make_fx_quote("USD", rate, noon) for rate in (90, 100, 0)]
    books.send(
        FX_RATES,
        *quotes,
        make_fx_quote("USD", 70, "2025-03-10T12:00:01"),
        make_fx_quote("EUR", 5, "soon"),
    )
    entry_fields = {"exchange_rate": 102, "entry_date": to_epoch_micros(noon)}
    books.send(
        HEADERS,
        header(txn_id="tied", currency="USD", **entry_fields),
        header(
            txn_id="too early", currency="USD", entry_date=to_epoch_micros(noon) - 1
        ),
        header(txn_id="unquoted", currency="EUR", **entry_fields),
        header(txn_id="local", **entry_fields),
    )
    assert values(
        books.run_once(posting_rate_check), "txn_id", "market_rate", "deviation_pct"
    ) == [
        ("tied", 100, 2.0),
        ("too early", None, None),
        ("unquoted", None, None),
    ]


def test_outliers_exceed_ten_times_lower_median_per_debit_credit_side(books):
    amounts = [1, 2, 2, 9, 20, 20.01, -5]
    lines = [line(gl_id=key, amount=amount) for key, amount in enumerate(amounts)]
    others = [
        line(gl_id=8, amount=999, debit_credit="D"),
        line(gl_id=9),
        deletion(2000, gl_id=9),
    ]
    books.send(LINES, *lines, *others)

    outliers_df = books.run_once(ledger_amount_outliers)
    assert values(outliers_df.drop("times_median")) == [
        (5, "5111", "C", Decimal("20.01"), 2, 6)
    ]


def test_offset_gaps_are_detected_per_topic_and_partition(books):
    def add_messages(
        table: str, topic: str | None, partition: int, *offsets: int
    ) -> None:
        metadata = {"topic": topic, "kafka_partition": partition}
        rows = [
            {**metadata, "kafka_offset": n, "kafka_timestamp": make_ts(n)}
            for n in offsets
        ]
        books.add(table, rows)

    def make_ts(seconds: int) -> datetime:
        return SENT_AT + timedelta(seconds=seconds)

    add_messages("ar_bronze", None, 0, 9000, 5, 7, 7, 8)
    add_messages("ar_bronze", None, 1, 6)
    add_messages("master_bronze", "a", 0, 1, 3)
    add_messages("master_bronze", "b", 0, 2)

    assert values(books.run_once(offset_gap_audit)) == [
        ("ar_bronze", None, 0, 6, 6, 1, make_ts(5), make_ts(7)),
        ("ar_bronze", None, 0, 9, 8999, 8991, make_ts(8), make_ts(9000)),
        ("master_bronze", "a", 0, 2, 2, 1, make_ts(1), make_ts(3)),
    ]


def test_rejected_invoices_list_all_errors_in_order_and_are_counted_by_first_error(
    books,
):
    rows = books.send(
        RECEIVABLES, make_receivable(customer_id=None, amount=-1, status=None), "[]"
    )
    books.add(RECEIVABLES.table, rows)
    books.send(
        PAYABLES, make_payable(status="DISPUTED"), deletion(1, ap_id=None), None, None
    )
    books.send(PAYABLES, deletion(1, ap_id=1), make_payable(paid_amount=100))

    error_codes = [
        "PAID_EXCEEDS_AMOUNT",
        "NULL_CUSTOMER_ID",
        "NEGATIVE_AMOUNT",
        "INVALID_STATUS",
    ]
    rejected_df = books.run(quarantine_open_items)
    assert values(
        rejected_df, "kafka_offset", "item_id", "_error_column", "all_errors"
    ) == [
        (0, 1, "paid_amount", error_codes),
        (1, None, "raw_payload", ["MALFORMED_JSON"]),
        (2, 1, "status", ["INVALID_STATUS"]),
        (3, None, "ap_id", ["NULL_KEY"]),
        (4, None, "raw_payload", ["MALFORMED_JSON"]),
        (5, None, "raw_payload", ["MALFORMED_JSON"]),
    ]
    payables = ["accounts_payable"]
    receivables = ["accounts_receivable"]
    assert values(books.run(dq_rule_summary)) == [
        ("ALL", 6, 4, 2, payables + receivables),
        ("INVALID_STATUS", 1, 1, 1, payables),
        ("MALFORMED_JSON", 3, 1, 2, payables + receivables),
        ("NULL_KEY", 1, 1, 1, payables),
        ("PAID_EXCEEDS_AMOUNT", 1, 1, 1, receivables),
    ]


def test_rejection_is_resolved_by_next_valid_change_with_delete_as_fallback(books):
    books.send(
        HEADERS,
        *(header(txn_id="mended", status=None, at=ts) for ts in (None, 0, 2 * HOUR_MS)),
        deletion(HOUR_MS, txn_id="mended"),
        *(header(txn_id="mended", at=ts) for ts in (3 * HOUR_MS, 9 * HOUR_MS)),
        header(txn_id="deleted", status=None),
        deletion(1000, txn_id="deleted"),
        header(txn_id="spoiled"),
        header(txn_id="spoiled", status=None),
        header(txn_id=None),
        deletion(2000, txn_id=None),
    )
    assert values(books.run_once(quarantine_resolution)) == [
        ("transactions", "INVALID_STATUS", 5, 3, 1, 1, 2.0),
        ("transactions", "NULL_TXN_ID", 2, 0, 0, 2, None),
    ]
