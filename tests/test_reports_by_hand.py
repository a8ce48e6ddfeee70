"""Hand-computed edge case tests for tables and reports: ties, nulls, boundaries and deletes."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tallylake.explore.browse import rows_loaded_today
from tallylake.feeds.budget_sheet import budget_sheet_changes
from tallylake.open_items.customers import customer_payment_behaviour
from tallylake.open_items.due_dates import cash_due_forecast, oldest_open_items
from tallylake.open_items.settlement import clearing_groups
from tallylake.reports.balances import (
    account_running_balance,
    consolidated_trial_balance,
)
from tallylake.reports.currency import ledger_local_currency
from tallylake.reports.master_data import active_master_data
from tallylake.reports.statements import profit_and_loss_rollup
from tallylake.silver.jobs import cdc_decode_changes, silver_fx_rates
from tallylake.sources import topics
from tallylake.sources.topics import HEADERS, LINES, PAYABLES, RECEIVABLES
from tests.books import (
    SENT_AT,
    make_change,
    make_customer,
    day,
    deletion,
    make_export_line,
    header,
    line,
    make_payable,
    make_fx_quote,
    make_receivable,
    vendor,
)
from tests.comparison import values

CHART_OF_ACCOUNTS = [
    {
        "account_id": "5111",
        "account_type": "REVENUE",
        "account_name": "Sales",
        "is_active": True,
    },
    {"account_id": "6411", "account_type": "EXPENSE"},
]
EXPENSE = {"account_id": "6411", "debit_credit": "D"}


def test_cdc_decode_deduplicates_messages_and_handles_all_formats(books):
    wrapped_message = {"payload": header(op=None, total_debit="n/a"), "txn_id": "outer"}
    rows = books.send(
        HEADERS, header(payload=1), wrapped_message, {"__deleted": "true"}, "[1]"
    )
    books.add(HEADERS.table, rows)

    columns = (
        "shape",
        "_cdc_op",
        "_is_deleted",
        "txn_id",
        "total_debit",
        "posting_month",
    )
    assert values(books.run_once(cdc_decode_changes), "kafka_offset", *columns) == [
        (0, "FLAT", "c", False, "T1", 100, "2025-03"),
        (1, "WRAPPED", "c", False, "T1", None, "2025-03"),
        (2, "FLAT", "c", True, None, None, None),
        (3, "UNREADABLE", None, None, None, None, None),
    ]


def test_ledger_conversion_uses_latest_valid_fx_quote(books):
    books.send(
        topics.FX_RATES,
        make_fx_quote("USD", 1),
        make_fx_quote("USD", 2.5),
        make_fx_quote("USD", None),
    )
    books.send(
        topics.FX_RATES,
        make_fx_quote("eur", 7),
        make_fx_quote(None, 8),
        make_fx_quote("VND", 9),
    )
    books.send(
        topics.FX_RATES,
        make_fx_quote("USD", 3),
        kafka_timestamp=SENT_AT - timedelta(hours=1),
    )
    books.send(
        HEADERS, *(header(txn_id=code, currency=code) for code in ("USD", "EUR", "VND"))
    )
    line_keys = enumerate(["USD", "EUR", "VND", "no header"])
    lines = [
        line(gl_id=gl_id, txn_id=txn_id, amount=-0.01, amount_vnd=5)
        for gl_id, txn_id in line_keys
    ]
    books.send(LINES, *lines)

    rates = values(books.run(silver_fx_rates), "currency", "rate_vnd")
    assert rates == [("USD", Decimal("2.5")), ("VND", 9), ("eur", 7)]
    assert values(books.run(ledger_local_currency).drop("amount")) == [
        (0, "USD", Decimal("2.5"), True, Decimal("-0.03")),
        (1, "EUR", 1, False, Decimal("-0.01")),
        (2, "VND", 1, True, Decimal("-0.01")),
        (3, None, 1, False, Decimal("-0.01")),
    ]


def test_budget_changes_diff_against_previous_non_empty_snapshot(books):
    snapshots = [
        [("B1", "5", "OK"), ("B2", "1", "OK"), ("B2", "2", "OK"), ("B3", "3", "OK")],
        [("", "9", "OK")],
        [("B2", "2", "OK"), ("B1", "5", "ok")],
    ]
    poll_times = [SENT_AT + timedelta(hours=hours) for hours in range(3)]
    for polled_at, snapshot in zip(poll_times, snapshots, strict=True):
        rows = [
            {"budget_id": key, "budget_amount": amount, "status": status}
            for key, amount, status in snapshot
        ]
        snapshot_key = {"sheet_id": "S", "polled_at": polled_at}
        books.add(
            "budget_sheet",
            [{**snapshot_key, "row_no": n, **row} for n, row in enumerate(rows)],
        )

    assert values(books.run_once(budget_sheet_changes).drop("sheet_id")) == [
        (poll_times[0], "B1", "ADDED", None, 5, None, "OK"),
        (poll_times[0], "B2", "ADDED", None, 2, None, "OK"),
        (poll_times[0], "B3", "ADDED", None, 3, None, "OK"),
        (poll_times[2], "B1", "CHANGED", 5, 5, "OK", "ok"),
        (poll_times[2], "B3", "REMOVED", 3, None, "OK", None),
    ]


def test_rows_loaded_today_includes_records_with_any_valid_message_today(books):
    midnight = datetime(2025, 6, 30, tzinfo=UTC)
    yesterday = midnight - timedelta(microseconds=1)
    books.send(LINES, *(line(gl_id=key) for key in range(4)), ingested_at=yesterday)
    today_messages = [
        line(gl_id=1, at=1),
        line(gl_id=2, amount=0),
        deletion(2000, gl_id=3),
    ]
    books.send(LINES, *today_messages, ingested_at=midnight)

    assert values(books.run_once(rows_loaded_today)) == [
        ("silver_general_ledger", "1", midnight, False),
        ("silver_general_ledger", "3", midnight, True),
    ]


def test_master_data_lists_only_currently_active_records(books):
    books.add("chart_of_accounts", CHART_OF_ACCOUNTS)
    books.add("plants", [{"plant_id": "P1", "plant_name": "Mill", "is_active": False}])
    books.send(
        topics.CUSTOMERS, make_customer(at=2000, is_active=False), make_customer()
    )
    books.send(topics.VENDORS, vendor(payment_terms="NET15", currency="USD"))
    books.send(topics.VENDORS, vendor(vendor_id="V2"), deletion(2000, vendor_id="V2"))
    books.send(
        topics.COST_CENTERS,
        make_change(cost_center_id="C", cc_type="ADMIN", is_active=True),
    )

    assert values(books.run_once(active_master_data)) == [
        ("ACCOUNT", "5111", "Sales", "REVENUE", None, None),
        ("COST_CENTER", "C", None, "ADMIN", None, None),
        ("VENDOR", "V1", "Hill Farm", None, "NET15", "USD"),
    ]


def test_oldest_open_items_returns_first_500_by_due_date_and_id(books):
    books.send(RECEIVABLES, *(make_receivable(ar_id=key) for key in range(501, 0, -1)))
    books.send(
        PAYABLES,
        make_payable(ap_id=1, due_date=None),
        make_payable(ap_id=2, status="PARTIAL", amount=-1),
        make_payable(ap_id=3, status="OVERDUE"),
        make_payable(ap_id=4, due_date=day("2025-04-08")),
    )
    assert values(
        books.run_once(oldest_open_items), "ledger", "item_rank", "item_id"
    ) == [
        *[("AP", 1, 4), ("AP", 2, 2), ("AP", 3, 1)],
        *[("AR", rank, rank) for rank in range(1, 501)],
    ]


def test_payment_behaviour_counts_only_paid_invoices_with_non_null_dates(books):
    due_date = day("2025-04-09")
    paid_invoices = [
        make_receivable(ar_id=n, status="PAID", cleared_date=due_date + n)
        for n in (-3, 0, 1, 10)
    ]
    books.send(RECEIVABLES, *paid_invoices, make_receivable(ar_id=20, status="PAID"))
    books.send(
        RECEIVABLES, make_receivable(ar_id=21, customer_id="K2", cleared_date=due_date)
    )

    assert values(books.run_once(customer_payment_behaviour)) == [
        ("K1", 4, 32.0, 0.5, 10, 50.0)
    ]


def test_cash_forecast_assigns_overdue_and_undated_items_to_current_week(books):
    books.send(
        RECEIVABLES,
        make_receivable(ar_id=1, paid_amount=40),
        make_receivable(ar_id=2, due_date=day("2025-07-06")),
        make_receivable(ar_id=3, paid_amount=100),
        make_receivable(ar_id=4, status="PAID"),
    )
    books.send(PAYABLES, make_payable(due_date=day("2025-07-07")))
    books.send(PAYABLES, make_payable(ap_id=2, due_date=None, currency=None))

    assert values(books.run_once(cash_due_forecast)) == [
        (None, date(2025, 6, 30), 0, 100, -100, -100),
        ("VND", date(2025, 6, 30), 160, 0, 160, 160),
        ("VND", date(2025, 7, 7), 0, 100, -100, 60),
    ]


def test_consolidated_trial_balance_includes_subsidiary_debits_and_credits(books):
    books.add("chart_of_accounts", CHART_OF_ACCOUNTS)
    books.send(HEADERS, header(), header(txn_id="undated", posting_date=None))
    books.send(
        LINES, line(amount_vnd=250), line(gl_id=2, txn_id="undated", amount=None)
    )
    file_metadata = {"file_name": "f", "delivered_at": SENT_AT}
    lines = [
        {**file_metadata, "line_no": n, "line_text": make_export_line("N1", 10 * n)}
        for n in (2, 3)
    ]
    books.add("invoice_csv_lines", lines)

    assert values(books.run_once(consolidated_trial_balance)) == [
        ("131", "2025-03", "UNMAPPED", 0, 0, 30, 0, 30),
        ("5111", None, "REVENUE", 0, 0, 0, 0, 0),
        ("5111", "2025-03", "REVENUE", 0, 250, 0, 30, -280),
    ]


def test_profit_rolls_up_at_every_grain_and_keeps_null_plant_group(books):
    books.add("chart_of_accounts", CHART_OF_ACCOUNTS)
    books.send(topics.COST_CENTERS, make_change(cost_center_id="SALES", plant_id="P1"))
    books.send(HEADERS, header())
    books.send(
        LINES,
        line(gl_id=1),
        line(gl_id=2, debit_credit="D", amount=10),
        line(gl_id=3, cost_center=None, amount=25, **EXPENSE),
        line(gl_id=4, account_id="131"),
    )
    assert values(books.run_once(profit_and_loss_rollup)) == [
        (2025, "COMPANY", "C1", None, None, 90, 25, 65),
        (2025, "COST_CENTER", "C1", None, None, 0, 25, -25),
        (2025, "COST_CENTER", "C1", "P1", "SALES", 90, 0, 90),
        (2025, "GROUP", None, None, None, 90, 25, 65),
        (2025, "PLANT", "C1", None, None, 0, 25, -25),
        (2025, "PLANT", "C1", "P1", None, 90, 0, 90),
    ]


def test_running_balance_sorts_null_dates_first_and_breaks_ties_by_id(books):
    extra_headers = [
        header(txn_id="undated", posting_date=None),
        header(txn_id="C2", company_code="C2"),
    ]
    books.send(HEADERS, header(), *extra_headers)
    books.send(
        LINES,
        line(gl_id=10, amount=None),
        line(gl_id=9, debit_credit="D", amount_vnd=30),
        line(gl_id=11, txn_id="undated"),
        line(gl_id=12, txn_id="C2"),
        line(gl_id=13, debit_credit=None),
    )
    ledger_df = books.run_once(account_running_balance)
    assert values(
        ledger_df, "company_code", "entry_no", "gl_id", "signed_vnd", "balance_vnd"
    ) == [
        ("C1", 1, 11, -100, -100),
        ("C1", 2, 9, 30, -70),
        ("C1", 3, 10, 0, -70),
        ("C2", 1, 12, -100, -100),
    ]


def test_clearing_groups_link_receipts_transitively_by_invoice(books):
    books.send(
        HEADERS, *(header(txn_id=txn_id, doc_type="DZ") for txn_id in "ABCDE"), header()
    )
    edges = [
        ("C", "1"),
        ("B", "1"),
        ("B", "2"),
        ("A", "2"),
        ("D", "3"),
        ("E", ""),
        ("T1", "3"),
    ]
    payments = [
        {"txn_id": txn_id, "assignment": invoice_no, "account_id": "131"}
        for txn_id, invoice_no in edges
    ]
    books.send(
        LINES,
        *(
            line(gl_id=n, amount=n or None, **payment)
            for n, payment in enumerate(payments)
        )
    )

    assert values(books.run_once(clearing_groups)) == [
        *[(txn_id, "A", 3, 2, 6) for txn_id in "ABC"],
        ("D", "D", 1, 1, 4),
    ]
