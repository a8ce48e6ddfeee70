"""Tests for reports on balances, FX rates and record history, using hand-computed results."""

from datetime import UTC, date, datetime
from decimal import Decimal

from tallylake.feeds.fx import fx_corridor_clamp, fx_daily_history
from tallylake.open_items.customers import credit_limit_exposure
from tallylake.open_items.due_dates import ar_aging_month_ends
from tallylake.reports.balances import account_period_balances
from tallylake.reports.currency import fx_revaluation
from tallylake.reports.statements import vat_summary
from tallylake.sources.topics import (
    CUSTOMERS,
    FX_RATES,
    HEADERS,
    LINES,
    PAYABLES,
    RECEIVABLES,
)
from tallylake.streaming.customer_history import customer_history
from tests.books import (
    make_customer,
    day,
    deletion,
    header,
    line,
    to_epoch_micros,
    make_payable,
    make_receivable,
)
from tests.comparison import values


def make_fx_quote(rate: float, **fields: object) -> dict:
    return {
        "quote_currency": "USD",
        "vnd_per_unit": rate,
        "rate_date": "2025-06-28",
        **fields,
    }


def test_balances_carry_forward_through_months_without_postings(books):
    books.send(HEADERS, header(), header(txn_id="old", posting_date=day("2020-01-01")))
    books.send(LINES, line(amount=30), line(gl_id=2, txn_id="old", debit_credit="D"))
    settings = books.settings(
        first_day=date(2025, 2, 1), clock=datetime(2025, 4, 15, tzinfo=UTC)
    )

    assert values(books.run(account_period_balances, settings)) == [
        ("C1", "5111", "2025-02", 100, 0, 0, 100),
        ("C1", "5111", "2025-03", 100, 0, 30, 70),
        ("C1", "5111", "2025-04", 70, 0, 0, 70),
    ]


def test_vat_without_local_amount_uses_document_exchange_rate(books):
    books.send(HEADERS, header(currency="USD", exchange_rate=2.5))
    books.send(
        LINES,
        line(gl_id=1, account_id="3331", amount=10.01),
        line(gl_id=2, account_id="1331", debit_credit="D", amount_vnd=30),
    )
    assert values(books.run(vat_summary)) == [
        ("C1", "2025-03", Decimal("25.03"), 30, Decimal("-4.97"), 1)
    ]


def test_historical_aging_uses_state_as_of_each_month_end(books):
    april_ms = to_epoch_micros("2025-04-01") // 1000
    june_ms = to_epoch_micros("2025-06-01") // 1000
    books.send(
        RECEIVABLES,
        make_receivable(at=april_ms - 1),
        make_receivable(at=april_ms, paid_amount=40),
        make_receivable(at=june_ms, status="PAID"),
    )
    aging_df = books.run(ar_aging_month_ends)
    assert values(aging_df, "month_end", "aging_bucket", "outstanding_amount") == [
        (date(2025, 3, 31), "CURRENT", 100),
        (date(2025, 4, 30), "1_30_DAYS", 60),
        (date(2025, 5, 31), "31_60_DAYS", 60),
    ]


def test_credit_breach_requires_exceeding_limit_and_null_dates_sort_last(books):
    books.send(CUSTOMERS, make_customer(credit_limit=200))
    books.send(
        RECEIVABLES,
        make_receivable(ar_id=1, invoice_date=None),
        make_receivable(ar_id=2),
        make_receivable(ar_id=3),
        make_receivable(ar_id=4, customer_id="unknown"),
    )
    exposure_df = books.run_once(credit_limit_exposure)
    assert values(exposure_df, "customer_id", "utilization_pct", "breach_ar_id") == [
        ("K1", 150.0, 1),
        ("unknown", None, None),
    ]


def test_fx_rate_increase_yields_gain_on_receivables_and_loss_on_payables(books):
    usd_fields = {
        "currency": "USD",
        "amount": 100,
        "amount_vnd": 200,
        "paid_amount": 50,
    }
    books.send(FX_RATES, make_fx_quote(3))
    books.send(RECEIVABLES, make_receivable(**usd_fields))
    books.send(PAYABLES, make_payable(**usd_fields))

    assert values(books.run_once(fx_revaluation), "ledger", "gain_vnd") == [
        ("AP", -50),
        ("AR", 50),
    ]


def test_close_rate_is_forward_filled_on_days_without_valid_quotes(books):
    books.send(
        FX_RATES,
        make_fx_quote(5, rate_time="16:00:00"),
        make_fx_quote(7, rate_time="09:00:00"),
        make_fx_quote(0, rate_date="2025-06-29"),
        make_fx_quote(9, rate_date="2025-06-31"),
    )
    assert values(
        books.run(fx_daily_history), "rate_date", "high_rate", "close_rate"
    ) == [
        (date(2025, 6, 28), 7, 5),
        (date(2025, 6, 29), None, 5),
        (date(2025, 6, 30), None, 5),
    ]


def test_rate_at_corridor_boundary_is_not_clamped(books):
    books.send(
        FX_RATES,
        *(make_fx_quote(rate, sbv_reference=100) for rate in (94, 105, 105.001)),
        make_fx_quote(1)
    )
    assert values(books.run(fx_corridor_clamp), "clamped_rate", "was_clamped") == [
        (1, False),
        (95, True),
        (105, False),
        (105, True),
    ]


def test_customer_history_orders_late_arriving_changes_by_event_time(books):
    books.send(
        CUSTOMERS,
        make_customer(at=1000),
        make_customer(at=3000),
        deletion(4000, customer_id="K1"),
    )
    assert books.run(customer_history).count() == 1
    books.send(CUSTOMERS, make_customer(at=2000, customer_name="Renamed"))

    history_df = books.run(customer_history).selectExpr(
        "version_no",
        "customer_name",
        "unix_seconds(valid_from)",
        "unix_seconds(valid_to)",
    )
    assert values(history_df) == [
        (1, "Corner Shop", 1, 2),
        (2, "Renamed", 2, 3),
        (3, "Corner Shop", 3, 4),
    ]
