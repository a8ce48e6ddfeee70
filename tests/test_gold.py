"""Tests for gold marts and their stored output, using hand-computed results on a small dataset."""

from decimal import Decimal

from tallylake import RuleSet
from tallylake.gold import build, catalog, marts
from tallylake.silver.read import all_rows
from tallylake.sources.topics import HEADERS
from tests.comparison import values


def read_mart_rows(books, mart, *columns: str) -> list[tuple]:
    return values(build.read_mart(books.lake(), mart), *columns)


def test_revenue_sums_posted_credits_in_local_currency(refreshed):
    measures = (
        "revenue_vnd",
        "num_line_items",
        "num_transactions",
        "avg_revenue_per_line",
    )
    assert read_mart_rows(
        refreshed, catalog.REVENUE_BY_PRODUCT, "product_name", *measures
    ) == [("Fresh milk", 301, 2, 1, 150)]


def test_revenue_accounts_are_configurable(refreshed):
    source_dfs = [
        all_rows(refreshed.lake(), table)
        for table in catalog.REVENUE_BY_PRODUCT.sources
    ]
    revenue_df = marts.revenue_by_product(
        *source_dfs, RuleSet(revenue_accounts=["511", "512"])
    )
    assert values(revenue_df, "product_line", "revenue_vnd") == [
        ("5111", 301),
        ("5121", 70),
    ]


def test_aging_excludes_paid_invoices_and_keeps_unmatched_partners(refreshed):
    measures = (
        "num_invoices",
        "total_outstanding_vnd",
        "avg_overdue_days",
        "collection_rate_pct",
    )
    assert read_mart_rows(
        refreshed, catalog.AR_AGING, "customer_id", "customer_name", *measures
    ) == [
        ("K1", "Corner Shop", 2, 175, Decimal("7.5"), Decimal("12.50")),
        ("K9", None, 1, 100, 0, 0),
    ]
    assert read_mart_rows(
        refreshed, catalog.AP_AGING, "vendor_name", "payment_rate_pct"
    ) == [("Hill Farm", None)]


def test_budget_vs_actual_keeps_unmatched_rows_from_both_sides(refreshed):
    measures = ("budget", "actual", "status_flag", "completion_pct")
    assert read_mart_rows(
        refreshed, catalog.BUDGET_VS_ACTUAL, "cost_center", *measures
    ) == [
        ("ADMIN", 0, 5, "OVER_BUDGET", None),
        ("PLANT", 50, 0, "UNDER_BUDGET", 0),
        ("SALES", 90, 30, "UNDER_BUDGET", Decimal("33.33")),
    ]


def test_trial_balance_cash_flow_and_dq_monitoring_marts(refreshed):
    assert read_mart_rows(
        refreshed, catalog.TRIAL_BALANCE, "account_id", "net_balance_vnd"
    ) == [
        ("5111", -301),
        ("5121", -70),
        ("6411", 35),
    ]
    assert read_mart_rows(
        refreshed, catalog.CASH_FLOW_SUMMARY, "flow_category", "num_transactions"
    ) == [
        ("PURCHASE_INVOICE", 1),
        ("REVENUE_INVOICE", 1),
    ]
    assert read_mart_rows(
        refreshed, catalog.DQ_MONITORING, "error_type", build.COMPUTED_AT
    ) == [("MISSING_COST_CENTER", refreshed.lake().now)]
