"""Tests for data quality rules and derived columns on individual messages."""

from datetime import date

import pytest

from tallylake.silver.tables import (
    VALIDATED_TABLES,
    GENERAL_LEDGER,
    PAYABLES,
    RECEIVABLES,
    TRANSACTIONS,
)
from tallylake.silver.transform import validate_messages, with_errors
from tests.books import (
    LakehouseHarness,
    day,
    deletion,
    header,
    line,
    to_epoch_micros,
    make_payable,
    make_receivable,
)
from tests.comparison import collect_rows

TODAY = day("2025-06-30")
TOMORROW = day("2025-07-01")


def expect_errors(*errors: str) -> dict:
    return {"all_errors": list(errors), "_error_type": errors[0], "dq_is_clean": False}


EXPECTED_CLEAN = {"all_errors": [], "dq_is_clean": True, "outcome": "clean"}

HEADER_CASES = {
    "sound": (header(), EXPECTED_CLEAN),
    **{
        code: (header(currency=code), EXPECTED_CLEAN)
        for code in ("VND", "USD", "EUR", "JPY", "SGD")
    },
    "unknown currency": (header(currency="XYZ"), expect_errors("INVALID_CURRENCY")),
    "lower-case currency": (header(currency="vnd"), expect_errors("INVALID_CURRENCY")),
    "no currency": (header(currency=None), expect_errors("INVALID_CURRENCY")),
    "both totals zero": (
        header(total_debit=0, total_credit=0),
        expect_errors("AMOUNT_ZERO"),
    ),
    "one total zero": (header(total_debit=0), EXPECTED_CLEAN),
    "zero and no total": (header(total_debit=0, total_credit=None), EXPECTED_CLEAN),
    "negative debit": (header(total_debit=-1), expect_errors("NEGATIVE_AMOUNT")),
    "negative and no total": (
        header(total_debit=None, total_credit=-1),
        expect_errors("NEGATIVE_AMOUNT"),
    ),
    "unknown status": (header(status="PARKED"), expect_errors("INVALID_STATUS")),
    "no status": (header(status=None), expect_errors("INVALID_STATUS")),
    "no company": (header(company_code=None), expect_errors("NULL_COMPANY_CODE")),
    "no key": (header(txn_id=None), expect_errors("NULL_TXN_ID")),
    "posted today": (header(posting_date=TODAY), EXPECTED_CLEAN),
    "posted tomorrow": (
        header(posting_date=TOMORROW),
        expect_errors("FUTURE_POSTING_DATE"),
    ),
    "no posting date": (
        header(posting_date=None),
        {**EXPECTED_CLEAN, "posting_month": None},
    ),
    "month": (header(posting_date=20_000), {"posting_month": "2024-10"}),
    "several faults": (
        header(currency="", status="", total_debit=-1),
        expect_errors("NEGATIVE_AMOUNT", "INVALID_STATUS", "INVALID_CURRENCY")
        | {"_error_column": "total_debit/total_credit", "dq_wrong_currency": True},
    ),
    "bare delete": (deletion(1, txn_id="T1"), {**EXPECTED_CLEAN, "outcome": "deletes"}),
    "keyless delete": (
        deletion(1),
        expect_errors("NULL_TXN_ID") | {"outcome": "rejected"},
    ),
    "unreadable": ("{", expect_errors("MALFORMED_JSON") | {"outcome": "unreadable"}),
}

LINE_CASES = {
    "sound": (line(), EXPECTED_CLEAN),
    "no key": (
        line(gl_id=None),
        expect_errors("NULL_KEY") | {"_error_column": "gl_id"},
    ),
    "no cost center": (line(cost_center=None), expect_errors("MISSING_COST_CENTER")),
    "empty cost center": (line(cost_center=""), EXPECTED_CLEAN),
    "zero amount": (line(amount=0), expect_errors("AMOUNT_ZERO")),
    "no amount": (line(amount=None), EXPECTED_CLEAN),
    "negative debit": (
        line(debit_credit="D", amount=-5),
        expect_errors("NEGATIVE_AMOUNT"),
    ),
    "negative credit": (line(debit_credit="C", amount=-5), EXPECTED_CLEAN),
    "negative without a side": (line(debit_credit=None, amount=-5), EXPECTED_CLEAN),
    "month": (
        line(created_at=to_epoch_micros("2025-02-01") - 1),
        {"created_month": "2025-01"},
    ),
}


def build_invoice_cases(make_invoice) -> dict:
    return {
        "sound": (
            make_invoice(),
            {**EXPECTED_CLEAN, "aging_bucket": "CURRENT", "invoice_month": "2025-03"},
        ),
        "negative": (
            make_invoice(amount=-1),
            expect_errors("PAID_EXCEEDS_AMOUNT", "NEGATIVE_AMOUNT"),
        ),
        "overpaid": (
            make_invoice(paid_amount=100.01),
            expect_errors("PAID_EXCEEDS_AMOUNT"),
        ),
        "paid in full": (make_invoice(paid_amount=100), EXPECTED_CLEAN),
        "unknown status": (
            make_invoice(status="CANCELLED"),
            expect_errors("INVALID_STATUS"),
        ),
        "dated tomorrow": (
            make_invoice(invoice_date=TOMORROW),
            expect_errors("FUTURE_INVOICE_DATE"),
        ),
        "partly paid": (
            make_invoice(paid_amount=40),
            {"outstanding_amount": 60, "outstanding_vnd": 60},
        ),
        "no payment": (make_invoice(paid_amount=None), {"outstanding_amount": 100}),
        "no amount": (
            make_invoice(amount=None),
            {**EXPECTED_CLEAN, "outstanding_amount": None},
        ),
        "long overdue": (
            make_invoice(overdue_days=91),
            {"aging_bucket": "OVER_90_DAYS"},
        ),
        "paid late": (
            make_invoice(status="PAID", overdue_days=120),
            {"aging_bucket": "PAID"},
        ),
        "aged by due date": (
            make_invoice(overdue_days=None, due_date=TODAY - 31),
            {"aging_bucket": "31_60_DAYS"},
        ),
    }


CASES = {
    TRANSACTIONS: HEADER_CASES,
    GENERAL_LEDGER: LINE_CASES,
    RECEIVABLES: {
        **build_invoice_cases(make_receivable),
        "no customer": (
            make_receivable(customer_id=None),
            expect_errors("NULL_CUSTOMER_ID"),
        ),
        "disputed": (make_receivable(status="DISPUTED"), EXPECTED_CLEAN),
    },
    PAYABLES: {
        **build_invoice_cases(make_payable),
        "no vendor": (make_payable(vendor_id=None), expect_errors("NULL_VENDOR_ID")),
        "disputed": (make_payable(status="DISPUTED"), expect_errors("INVALID_STATUS")),
    },
}


@pytest.fixture(scope="module")
def screened(spark, tmp_path_factory):
    harness = LakehouseHarness(spark, tmp_path_factory.mktemp("rules"))
    results = {}
    for table in VALIDATED_TABLES:
        harness.send(table.topic, *(message for message, _ in CASES[table].values()))
        validated_df = validate_messages(
            harness.lake().messages(table.topic), table, date(2025, 6, 30)
        )
        sorted_rows = collect_rows(
            with_errors(validated_df, table).orderBy("kafka_offset")
        )
        results[table] = dict(zip(CASES[table], sorted_rows, strict=True))
    return results


@pytest.mark.parametrize(
    ("table", "case"),
    [(table, case) for table, cases in CASES.items() for case in cases],
    ids=lambda value: getattr(value, "source", value),
)
def test_message_validation(screened, table, case):
    _, expected = CASES[table][case]
    assert {name: screened[table][case][name] for name in expected} == expected
