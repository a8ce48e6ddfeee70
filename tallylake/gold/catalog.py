"""Catalog of gold marts, with their source tables and column tests."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallylake.functions import accounting
from tallylake.gold import marts
from tallylake.operators.expectations import Expectation, in_set, not_null
from tallylake.silver import tables
from tallylake.silver.tables import SilverTable


@dataclass(frozen=True, eq=False)
class Mart:
    """Definition of a gold table.

    Attributes:
        name: Name of the output table.
        compute: Transformation that builds the mart. Takes one DataFrame per source, in order,
            plus ``rules`` if the mart reads the ledger.
        sources: Upstream silver tables, pruned to the columns the mart reads.
        from_quarantine: Whether to read the sources' quarantine tables instead of their valid rows.
        required: Columns with a not-null test.
        accepted: Allowed values for each column with an accepted-values test.
    """

    name: str
    compute: Callable[..., DataFrame]
    sources: tuple[SilverTable, ...]
    from_quarantine: bool = False
    required: tuple[str, ...] = ()
    accepted: Mapping[str, Iterable[str]] = field(default_factory=dict)

    @property
    def reads_ledger(self) -> bool:
        return LEDGER_LINES in self.sources

    @property
    def tests(self) -> list[Expectation]:
        value_tests = [
            in_set(*item, name="accepted_values") for item in self.accepted.items()
        ]
        return [*map(not_null, self.required), *value_tests]


DOCUMENTS = tables.TRANSACTIONS.only(
    "status",
    "company_code",
    "fiscal_year",
    "fiscal_period",
    "posting_month",
    "exchange_rate",
)
LEDGER_LINES = tables.GENERAL_LEDGER.only(
    "txn_id",
    "account_id",
    "cost_center",
    "debit_credit",
    "amount",
    "amount_vnd",
    "_updated_at",
)
_BUDGET = tables.BUDGET_PLAN.only(
    "fiscal_year", "month", "cost_center", "account_code", "budget_amount"
)
_AGING_COLUMNS = (
    "status",
    "amount",
    "amount_vnd",
    "paid_amount",
    "outstanding_vnd",
    "overdue_days",
    "aging_bucket",
    "invoice_month",
    "updated_at",
)

REVENUE_BY_PRODUCT = Mart(
    "gold_revenue_by_product",
    marts.revenue_by_product,
    sources=(LEDGER_LINES, DOCUMENTS),
    required=("product_line", "posting_month", "revenue_vnd", "num_transactions"),
)
AR_AGING = Mart(
    "gold_ar_aging",
    marts.receivables_aging,
    sources=(
        tables.RECEIVABLES.only("customer_id", "sales_channel", *_AGING_COLUMNS),
        tables.CUSTOMERS.only(*marts.CUSTOMER_COLUMNS),
    ),
    required=("customer_id", "aging_bucket", "total_outstanding_vnd", "invoice_month"),
    accepted={"aging_bucket": accounting.AGING_BUCKETS},
)
AP_AGING = Mart(
    "gold_ap_aging",
    marts.payables_aging,
    sources=(
        tables.PAYABLES.only("vendor_id", *_AGING_COLUMNS),
        tables.VENDORS.only(*marts.VENDOR_COLUMNS),
    ),
    required=("vendor_id", "aging_bucket", "total_outstanding_vnd"),
    accepted={"aging_bucket": accounting.AGING_BUCKETS},
)
BUDGET_VS_ACTUAL = Mart(
    "gold_budget_vs_actual",
    marts.budget_vs_actual,
    sources=(_BUDGET, LEDGER_LINES, DOCUMENTS),
    required=("cost_center", "fiscal_year", "fiscal_period", "variance_vnd"),
    accepted={"status_flag": accounting.BUDGET_STATUSES},
)
TRIAL_BALANCE = Mart(
    "gold_trial_balance",
    marts.trial_balance,
    sources=(LEDGER_LINES, DOCUMENTS),
    required=(
        "account_id",
        "fiscal_year",
        "total_debit_vnd",
        "total_credit_vnd",
        "net_balance_vnd",
    ),
)
CASH_FLOW_SUMMARY = Mart(
    "gold_cash_flow_summary",
    marts.cash_flow_summary,
    sources=(DOCUMENTS.also("doc_type", "total_debit", "total_credit"),),
    required=(
        "company_code",
        "posting_month",
        "flow_category",
        "total_debit_vnd",
        "total_credit_vnd",
    ),
    accepted={
        "flow_category": (*accounting.FLOW_CATEGORIES.values(), accounting.OTHER_FLOW)
    },
)
DQ_MONITORING = Mart(
    "gold_dq_monitoring",
    marts.dq_monitoring,
    sources=tables.VALIDATED_KEY_ONLY_TABLES,
    from_quarantine=True,
    required=("source_table", "error_type", "quarantine_date", "error_count"),
)
BUDGET_VS_ACTUAL_BY_ACCOUNT = Mart(
    "gold_budget_vs_actual_by_account",
    marts.budget_vs_actual_by_account,
    sources=BUDGET_VS_ACTUAL.sources,
)

# Marts rebuilt on every refresh. All others are built on demand.
SCHEDULED_MARTS = (
    REVENUE_BY_PRODUCT,
    AR_AGING,
    AP_AGING,
    BUDGET_VS_ACTUAL,
    TRIAL_BALANCE,
    CASH_FLOW_SUMMARY,
    DQ_MONITORING,
)
ALL_MARTS = (*SCHEDULED_MARTS, BUDGET_VS_ACTUAL_BY_ACCOUNT)
