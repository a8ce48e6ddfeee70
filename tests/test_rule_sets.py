"""Tests for loads and marts under non-default rule sets, with hand-calculated expected values."""

import json

import pytest

from tallylake import RuleSet
from tallylake.cli import build_parser
from tallylake.gold.build import read_mart
from tallylake.gold.catalog import TRIAL_BALANCE
from tallylake.gold.changes import PROPOSED_RULES, rule_change_impact
from tallylake.plans.refresh import lakehouse_refresh
from tallylake.sources.topics import HEADERS, LINES, PAYABLES, RECEIVABLES
from tests.books import header, line, make_payable, make_receivable
from tests.comparison import values

CHART_OF_ACCOUNTS = [
    {"account_id": "112", "allows_cost_center": False},
    {"account_id": "5111", "allows_cost_center": True},
]
BANK_DEBIT_FIELDS = {"account_id": "112", "debit_credit": "D", "cost_center": None}


def test_per_account_cost_center_rule_balances_ledger_and_passes_quality_gate(books):
    books.add("chart_of_accounts", CHART_OF_ACCOUNTS)
    books.send(HEADERS, header(), header(txn_id="T2", status="PARKED"))
    settings = books.settings(rules=PROPOSED_RULES, refresh_max_error_pct=5)

    for at, amount in ((1000, 100), (2000, 7)):
        books.send(
            LINES,
            line(at=at, amount=amount),
            line(at=at, gl_id=2, amount=amount, **BANK_DEBIT_FIELDS),
        )
        assert values(books.run(lakehouse_refresh, settings), "status") == [("OK",)] * 5
        balances = values(
            read_mart(books.lake(), TRIAL_BALANCE), "account_id", "net_balance_vnd"
        )
        assert balances == [("112", amount), ("5111", -amount)]


def test_rule_change_impact_compares_rule_sets_without_writing_to_store(books):
    books.add("chart_of_accounts", CHART_OF_ACCOUNTS)
    books.send(
        HEADERS,
        header(currency="USD", exchange_rate=2.5),
        header(txn_id="in SGD", currency="SGD"),
        header(txn_id="parked", status="PARKED"),
    )
    books.send(
        LINES,
        line(gl_id=1, amount=10),
        line(gl_id=2, amount=1, amount_vnd=40, account_id="5121"),
        line(gl_id=3, amount=26, **BANK_DEBIT_FIELDS),
        line(gl_id=4, cost_center=None),
        line(gl_id=5, amount=1000, txn_id="in SGD"),
    )
    books.send(RECEIVABLES, make_receivable(amount=3, amount_vnd=1000, paid_amount=1))
    books.send(PAYABLES, make_payable(amount=0, amount_vnd=50))

    assert values(books.run(rule_change_impact)) == [
        ("DEFAULT", "2025-03", 0, 1050, 1010, 999, 50, 30.0),
        ("REVISED", "2025-03", 65, 65, 65, 667, 50, 20.0),
    ]
    assert not books.store_dir.exists()


def test_cli_loads_and_validates_rules_file(tmp_path):
    rules_file = tmp_path / "rules.json"
    arguments = ["lakehouse_refresh", "--input", "x", "--rules", str(rules_file)]
    rules_file.write_text(json.dumps({"currencies": ["VND"]}))
    assert build_parser().parse_args(arguments).rules == RuleSet(currencies=["VND"])

    for invalid_rules in (
        {"currencies": "VND"},
        {"revenue_accounts": []},
        {"currency": ["VND"]},
    ):
        rules_file.write_text(json.dumps(invalid_rules))
        with pytest.raises(SystemExit):
            build_parser().parse_args(arguments)
