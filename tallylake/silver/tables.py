"""Silver table definitions and their data quality rules."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, when, zeroifnull

from tallylake.functions import accounting
from tallylake.functions.money import rounded_ratio
from tallylake.functions.times import month_key, utc_date
from tallylake.operators.rules import Rule, not_one_of
from tallylake.rule_set import STANDARD_RULES, RuleSet
from tallylake.sources import topics
from tallylake.sources.topics import Topic


@dataclass(frozen=True, eq=False)
class SilverTable:
    """Configuration for loading a silver table and its quarantine table.

    Attributes:
        name: Silver table name.
        source: Source table name, also used for the quarantine table.
        topic: Source topic of the messages.
        key: Primary key column.
        columns: Business columns, both typed fields and derived columns.
        rules: Data quality rules, in error reporting order. Only the rule on the key column
            also applies to deletes.
        revise: Returns a rule set's overrides, which replace the rules with the same flags.
        derive: Returns the static derived columns.
        rederive: Returns the derived columns that depend on the current date and rule set.
            These are recomputed on every read.
        derived_from: Source fields required by the derived columns and rule overrides.
        partition_by: Partition columns and their types.
        amount: Column summed for control totals.
        keeps_evidence: Whether to retain audit columns: rule flags, CDC metadata and, for
            rejected rows, the raw payload.
    """

    name: str
    source: str
    topic: Topic
    key: str
    columns: tuple[str, ...]
    rules: tuple[Rule, ...]
    revise: Callable[[RuleSet], Iterable[Rule]] = lambda rule_set: ()
    derive: Callable[[], dict[str, Column]] = dict
    rederive: Callable[[date, RuleSet], dict[str, Column]] = lambda today, rule_set: {}
    derived_from: tuple[str, ...] = ()
    partition_by: Mapping[str, str] = field(default_factory=dict)
    amount: str | None = None
    keeps_evidence: bool = True

    @property
    def values(self) -> list[str]:
        """The non-key columns, all populated from the same message."""
        has_cdc_metadata = self.keeps_evidence and self.topic.is_change_stream
        cdc_columns = ["_cdc_op", "_cdc_ts_ms"] if has_cdc_metadata else []
        return [column for column in self.columns if column != self.key] + cdc_columns

    @property
    def flags(self) -> list[str]:
        """The data quality flag columns stored with each row."""
        return (
            [*(rule.flag for rule in self.rules), "dq_is_clean"]
            if self.keeps_evidence
            else []
        )

    @property
    def fields(self) -> list[str]:
        """The source fields required by the table's columns and rules."""
        rule_tokens = re.findall(
            r"\w+", " ".join(rule.broken_when for rule in self.rules)
        )
        required_names = {*self.columns, *self.derived_from, *rule_tokens}
        return [name for name in self.topic.fields if name in required_names]

    def only(self, *columns: str) -> "SilverTable":
        """Project the table to its key and the given columns, to avoid parsing unused fields."""
        partition_types = self.partition_by.items()
        return replace(
            self,
            columns=tuple(dict.fromkeys([self.key, *columns])),
            partition_by={
                name: data_type
                for name, data_type in partition_types
                if name in columns
            },
            keeps_evidence=False,
        )

    def also(self, *columns: str) -> "SilverTable":
        """Return a projection extended with the given columns."""
        return self.only(*self.columns, *columns)

    def under(self, rule_set: RuleSet) -> "SilverTable":
        """Return a copy with the rule set's overrides applied."""
        overrides = {rule.flag: rule for rule in self.revise(rule_set)}
        return replace(
            self, rules=tuple(overrides.get(rule.flag, rule) for rule in self.rules)
        )

    def month_and_amount(self) -> tuple[Column, Column]:
        """Return the partition month (as a string) and amount columns, each null if undefined."""
        month, amount = (
            col(name) if name else lit(None)
            for name in (next(iter(self.partition_by), None), self.amount)
        )
        return month.cast("string"), amount.cast("decimal(20,4)")


def _required_key_rule(key: str) -> Rule:
    return Rule("NULL_KEY", key, "dq_null_key", f"{key} IS NULL")


def _status_rule(statuses: Iterable[str]) -> Rule:
    return Rule(
        "INVALID_STATUS", "status", "dq_invalid_status", not_one_of("status", statuses)
    )


def _currency_rule(codes: Iterable[str]) -> Rule:
    return Rule(
        "INVALID_CURRENCY",
        "currency",
        "dq_wrong_currency",
        not_one_of("currency", codes),
    )


def _negative_amount_rule(column: str, condition: str) -> Rule:
    return Rule("NEGATIVE_AMOUNT", column, "dq_negative_amount", condition)


_TOTALS_ERROR_COLUMN = "total_debit/total_credit"

TRANSACTIONS = SilverTable(
    name="silver_transactions",
    source="transactions",
    topic=topics.HEADERS,
    key="txn_id",
    columns=(*topics.HEADERS.fields, "posting_month"),
    derive=lambda: {"posting_month": month_key("posting_date")},
    derived_from=("posting_date",),
    partition_by={"posting_month": "string"},
    rules=(
        _negative_amount_rule(
            _TOTALS_ERROR_COLUMN, "total_debit < 0 OR total_credit < 0"
        ),
        _status_rule(STANDARD_RULES.document_statuses),
        Rule("NULL_TXN_ID", "txn_id", "dq_null_txn_id", "txn_id IS NULL"),
        Rule(
            "NULL_COMPANY_CODE",
            "company_code",
            "dq_null_company_code",
            "company_code IS NULL",
        ),
        _currency_rule(STANDARD_RULES.currencies),
        Rule(
            "AMOUNT_ZERO",
            _TOTALS_ERROR_COLUMN,
            "dq_amount_zero",
            "total_debit = 0 AND total_credit = 0",
        ),
        Rule(
            "FUTURE_POSTING_DATE",
            "posting_date",
            "dq_future_posting",
            "posting_date > :today",
        ),
    ),
    revise=lambda rule_set: [
        _status_rule(rule_set.document_statuses),
        _currency_rule(rule_set.currencies),
    ],
    amount="total_debit",
)

COST_CENTER_REQUIRED = Rule(
    "MISSING_COST_CENTER",
    "cost_center",
    "dq_missing_cost_center",
    "cost_center IS NULL",
)
_COST_CENTER_BY_ACCOUNT = COST_CENTER_REQUIRED.only_where("allows_cost_center")

GENERAL_LEDGER = SilverTable(
    name="silver_general_ledger",
    source="general_ledger",
    topic=topics.LINES,
    key="gl_id",
    columns=(*topics.LINES.fields, "created_month"),
    derive=lambda: {"created_month": month_key(utc_date("created_at"))},
    derived_from=("created_at", "account_id"),
    partition_by={"created_month": "string"},
    rules=(
        _required_key_rule("gl_id"),
        _negative_amount_rule("amount", "debit_credit = 'D' AND amount < 0"),
        COST_CENTER_REQUIRED,
        Rule("AMOUNT_ZERO", _TOTALS_ERROR_COLUMN, "dq_amount_zero", "amount = 0"),
    ),
    revise=lambda rule_set: (
        [_COST_CENTER_BY_ACCOUNT] if rule_set.cost_center_by_account else []
    ),
    amount="amount",
)

_INVOICE_COLUMNS = (
    "outstanding_amount",
    "outstanding_vnd",
    "aging_bucket",
    "invoice_month",
)
_AGING_FIELDS = (
    "invoice_date",
    "due_date",
    "amount",
    "amount_vnd",
    "paid_amount",
    "overdue_days",
    "status",
)
_OVERPAID = Rule(
    "PAID_EXCEEDS_AMOUNT",
    "paid_amount",
    "dq_paid_exceeds_amount",
    "nvl(paid_amount, 0) > amount",
)
_FUTURE_INVOICE = Rule(
    "FUTURE_INVOICE_DATE", "invoice_date", "dq_future_invoice", "invoice_date > :today"
)
_NEGATIVE_INVOICE = _negative_amount_rule("amount", "amount < 0")


def _derive_invoice_columns() -> dict[str, Column]:
    return {
        "outstanding_amount": accounting.outstanding_amount("amount"),
        "invoice_month": month_key("invoice_date"),
    }


def _recompute_invoice_columns(today: date, rule_set: RuleSet) -> dict[str, Column]:
    days_overdue = coalesce("overdue_days", datediff(lit(today), "due_date"))
    bucket = when(accounting.is_unpaid(), accounting.aging_bucket(days_overdue))
    outstanding_vnd = accounting.outstanding_amount("amount_vnd")
    if rule_set.convert_paid_amounts:
        unpaid_amount = col("amount") - zeroifnull("paid_amount")
        prorated_vnd = rounded_ratio(
            col("amount_vnd") * unpaid_amount, col("amount"), 2
        )
        outstanding_vnd = when(col("amount") > 0, prorated_vnd).otherwise(
            outstanding_vnd
        )
    return {
        "outstanding_vnd": outstanding_vnd,
        "aging_bucket": bucket.otherwise("PAID"),
    }


RECEIVABLES = SilverTable(
    name="silver_receivables",
    source="accounts_receivable",
    topic=topics.RECEIVABLES,
    key="ar_id",
    columns=(*topics.RECEIVABLES.fields, *_INVOICE_COLUMNS),
    derive=_derive_invoice_columns,
    rederive=_recompute_invoice_columns,
    derived_from=_AGING_FIELDS,
    partition_by={"invoice_month": "string"},
    rules=(
        _required_key_rule("ar_id"),
        _OVERPAID,
        _FUTURE_INVOICE,
        Rule(
            "NULL_CUSTOMER_ID", "customer_id", "dq_null_customer", "customer_id IS NULL"
        ),
        _NEGATIVE_INVOICE,
        _status_rule(STANDARD_RULES.receivable_statuses),
    ),
    revise=lambda rule_set: [_status_rule(rule_set.receivable_statuses)],
    amount="amount",
)

PAYABLES = SilverTable(
    name="silver_payables",
    source="accounts_payable",
    topic=topics.PAYABLES,
    key="ap_id",
    columns=(*topics.PAYABLES.fields, *_INVOICE_COLUMNS),
    derive=_derive_invoice_columns,
    rederive=_recompute_invoice_columns,
    derived_from=_AGING_FIELDS,
    partition_by={"invoice_month": "string"},
    rules=(
        _required_key_rule("ap_id"),
        Rule("NULL_VENDOR_ID", "vendor_id", "dq_null_vendor", "vendor_id IS NULL"),
        _OVERPAID,
        _FUTURE_INVOICE,
        _NEGATIVE_INVOICE,
        _status_rule(STANDARD_RULES.payable_statuses),
    ),
    revise=lambda rule_set: [_status_rule(rule_set.payable_statuses)],
    amount="amount",
)

CUSTOMERS = SilverTable(
    name="silver_customers",
    source="customers",
    topic=topics.CUSTOMERS,
    key="customer_id",
    columns=tuple(topics.CUSTOMERS.fields),
    rules=(_required_key_rule("customer_id"),),
    amount="credit_limit",
)

VENDORS = SilverTable(
    name="silver_vendors",
    source="vendors",
    topic=topics.VENDORS,
    key="vendor_id",
    columns=tuple(topics.VENDORS.fields),
    rules=(_required_key_rule("vendor_id"),),
)

# Maps silver column names to their source fields in an FX quote.
_QUOTE_FIELDS = {
    "currency": "quote_currency",
    "rate_vnd": "vnd_per_unit",
    "effective_date": "rate_date",
    "fetched_at": "timestamp",
}

FX_RATES = SilverTable(
    name="silver_fx_rates",
    source="fx_rates",
    topic=topics.FX_RATES,
    key="currency",
    columns=(
        *_QUOTE_FIELDS,
        "source",
        "bank_buying_rate",
        "bank_selling_rate",
        "sbv_reference",
        "deviation_pct",
        "fiscal_year",
        "fiscal_period",
    ),
    derive=lambda: {
        column: col(source_field) for column, source_field in _QUOTE_FIELDS.items()
    },
    derived_from=tuple(_QUOTE_FIELDS.values()),
    rules=(
        _required_key_rule("currency"),
        Rule("NULL_RATE", "rate_vnd", "dq_null_rate", "rate_vnd IS NULL"),
    ),
    amount="rate_vnd",
)

BUDGET_PLAN = SilverTable(
    name="silver_budget_plan",
    source="budget_plan",
    topic=topics.BUDGET_PLAN,
    key="budget_id",
    columns=tuple(
        name for name in topics.BUDGET_PLAN.fields if name not in ("version", "source")
    ),
    partition_by={"month": "int"},
    rules=(_required_key_rule("budget_id"),),
    amount="budget_amount",
)

# Tables with business rules, covered by the data quality reports and the health gate.
VALIDATED_TABLES = (TRANSACTIONS, GENERAL_LEDGER, RECEIVABLES, PAYABLES)
VALIDATED_KEY_ONLY_TABLES = tuple(table.only() for table in VALIDATED_TABLES)
ALL_TABLES = (*VALIDATED_TABLES, CUSTOMERS, VENDORS, FX_RATES, BUDGET_PLAN)
