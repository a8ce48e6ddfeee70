"""Tests that incremental loads into a persistent store stay consistent with a single full load."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallylake import Lakehouse, set_default_settings
from tallylake.gold.build import read_mart
from tallylake.gold.catalog import AR_AGING
from tallylake.gold.changes import gold_refresh_changes
from tallylake.monitoring.freshness import freshness_sla_check
from tallylake.plans.compaction import store_compaction
from tallylake.plans.exclusive import AlreadyRunningError, table_write_lock
from tallylake.plans.refresh import lakehouse_refresh
from tallylake.quality.drift import silver_drift
from tallylake.quality.release import quarantine_release
from tallylake.quality.summaries import quarantine_resolution
from tallylake.settings import DEFAULTS
from tallylake.silver.effects import silver_incremental_load
from tallylake.silver.jobs import (
    silver_batch_run,
    silver_general_ledger,
    silver_receivables,
)
from tallylake.sources.topics import BUDGET_PLAN, HEADERS, LINES, RECEIVABLES
from tests.books import (
    day,
    deletion,
    header,
    line,
    to_epoch_micros,
)
from tests.comparison import values

MARCH = datetime(2025, 3, 11, tzinfo=UTC)

# All deterministic jobs that read silver, quarantine or gold tables.
READERS = """
    silver_transactions silver_general_ledger silver_receivables silver_payables silver_customers
    silver_vendors silver_fx_rates silver_budget_plan gold_revenue_by_product gold_ar_aging
    gold_ap_aging gold_budget_vs_actual gold_budget_vs_actual_by_account gold_trial_balance
    gold_cash_flow_summary gold_dq_monitoring dq_health_gate transactions_expectation_suite
    dq_error_breakdown dq_rule_summary quarantine_resolution silver_drift rows_loaded_today
    table_preview silver_csv_export mask_customer_pii ledger_amount_outliers cash_due_forecast
    ar_aging_month_ends credit_limit_exposure customer_payment_behaviour fx_revaluation
    ledger_local_currency
""".split()
LATER_READERS = """
    quarantine_transactions quarantine_general_ledger quarantine_open_items gold_column_tests
    freshness_sla_check layer_kpis
""".split()


def test_default_settings_use_current_time_and_enforce_health_gate(spark, books):
    books.send(HEADERS, header(), header(status=None))
    previous_settings = set_default_settings(DEFAULTS)
    try:
        clock_offset = datetime.now(UTC) - Lakehouse(spark, books.input_dir).now
        report_df = lakehouse_refresh(spark, str(books.input_dir))
    finally:
        set_default_settings(previous_settings)
    assert abs(clock_offset) < timedelta(minutes=1)
    assert values(report_df.filter("status = 'FAILED'"), "stage") == [("health_gate",)]


def test_drift_and_resolution_reflect_stored_state_not_current_rules(books):
    books.add("chart_of_accounts", [{"account_id": "112", "allows_cost_center": False}])
    books.send(LINES, line(account_id="112", cost_center=None))
    books.send(HEADERS, header(posting_date=day("2025-04-01")))
    books.run(quarantine_release, books.settings(clock=MARCH))
    books.send(HEADERS, header(at=2000))

    assert values(books.run(silver_drift)) == [
        ("transactions", "T1", "FUTURE_POSTING_DATE", "MISSING")
    ]
    assert values(books.run(quarantine_resolution), "error_type", "unresolved") == [
        ("FUTURE_POSTING_DATE", 1),
        ("MISSING_COST_CENTER", 1),
    ]


def test_incremental_load_reports_change_type_per_record(books):
    txn_ids = ("moved", "deleted", "resent", "outdated", "retimed")
    books.send(HEADERS, *(header(txn_id=txn_id, entry_date=1) for txn_id in txn_ids))
    books.send(HEADERS, deletion(1, txn_id="back"))
    books.send(BUDGET_PLAN, {"budget_id": "B1", "month": 2, "budget_amount": 5})
    books.run(silver_batch_run)
    books.send(
        HEADERS,
        header(txn_id="moved", at=2000, posting_date=day("2025-04-01"), total_debit=7),
        deletion(2000, txn_id="deleted"),
        header(txn_id="resent", entry_date=1),
        header(txn_id="outdated", at=1, total_debit=7),
        header(txn_id="retimed", entry_date=2),
        header(txn_id="back"),
        header(txn_id="new"),
    )

    assert values(books.run(silver_incremental_load).drop("table_name")) == [
        ("B1", "UNCHANGED", None, False, "2", 5, "2", 5),
        ("back", "RESTORED", 1000, False, "2025-03", 100, None, None),
        ("deleted", "DELETED", 1000, True, "2025-03", 100, "2025-03", 100),
        ("moved", "UPDATED", 2000, False, "2025-04", 7, "2025-03", 100),
        ("new", "INSERTED", 1000, False, "2025-03", 100, None, None),
        ("outdated", "UNCHANGED", 1000, False, "2025-03", 100, "2025-03", 100),
        ("resent", "UNCHANGED", 1000, False, "2025-03", 100, "2025-03", 100),
        ("retimed", "UPDATED", 1000, False, "2025-03", 100, "2025-03", 100),
    ]


def test_compaction_preserves_rows_and_allows_subsequent_loads(books):
    march, april = (to_epoch_micros(f"2025-0{month}-01") for month in (3, 4))
    rows = books.send(
        LINES, line(created_at=march), line(gl_id=2, created_at=april), "{"
    )
    books.run(silver_general_ledger)
    updated_line = line(at=2000, amount=0.5, created_at=april)
    books.send(LINES, updated_line, deletion(2000, gl_id=2), line(gl_id=3, amount=0))
    books.run(silver_general_ledger)

    assert values(books.run(store_compaction)) == [
        ("quarantine_general_ledger", "2025-06", 2, 1, None, None, 2, 1),
        ("silver_general_ledger", "2025-04", 2, 2, 1, Decimal("0.5"), 2, 2),
    ]
    files_before = set(books.store_dir.rglob("*.parquet"))
    books.run(store_compaction)
    assert set(books.store_dir.rglob("*.parquet")) == files_before

    with table_write_lock(
        books.lake(), books.lake().path("quarantine", "general_ledger")
    ):
        for job in (store_compaction, silver_general_ledger):
            with pytest.raises(AlreadyRunningError):
                books.run(job)
    books.add(LINES.table, rows)
    assert values(books.run(silver_general_ledger), "amount") == [
        (Decimal("0.5"),),
        (100,),
    ]
    assert pq.read_table(books.store_dir / "quarantine/general_ledger").num_rows == 2
