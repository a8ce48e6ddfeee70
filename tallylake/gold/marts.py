"""Transformations that build the finance marts from silver DataFrames."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tallylake.functions import accounting
from tallylake.functions.accounting import (
    is_credit,
    is_debit,
    is_posted,
    local_amount,
    has_account_prefix,
)
from tallylake.functions.money import (
    to_money,
    rounded_percent,
    rounded_ratio,
    total,
    whole_units,
)
from tallylake.functions.times import utc_date, format_utc_timestamp
from tallylake.operators.frames import union_all
from tallylake.operators.joins import lookup
from tallylake.rule_set import STANDARD_RULES, RuleSet

# Latest update timestamp among the source records aggregated into a mart row.
SOURCE_UPDATED_AT = "_source_updated_at"

BUDGET_TOLERANCE = Decimal("0.1")

# Customer and vendor attributes included in the aging marts.
CUSTOMER_COLUMNS = (
    "customer_name",
    "customer_type",
    "sales_region",
    "province",
    "credit_limit",
)
VENDOR_COLUMNS = ("vendor_name", "vendor_type", "country")

_PERIOD_COLUMNS = ("company_code", "fiscal_year", "fiscal_period", "posting_month")


def exclude_soft_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted silver rows."""
    return df.filter("NOT _is_deleted")


def _join_posted_headers(
    lines: DataFrame, headers: DataFrame, rules: RuleSet
) -> DataFrame:
    """Inner join non-deleted lines to posted headers, adding the company and period columns."""
    rate_columns = ["exchange_rate"] if rules.convert_missing_amounts else []
    posted_headers = headers.filter(is_posted()).select(
        "txn_id", *_PERIOD_COLUMNS, *rate_columns
    )
    joined = lookup(exclude_soft_deleted(lines), posted_headers, "txn_id", "inner")
    if not rules.convert_missing_amounts:
        return joined
    converted_amount = to_money(
        col("amount") * coalesce("exchange_rate", lit(Decimal(1)))
    )
    return joined.withColumn("amount_vnd", coalesce("amount_vnd", converted_amount))


def get_revenue_lines(
    lines: DataFrame, headers: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Return posted credits to revenue accounts, with ``product_line`` added."""
    sales = lines.filter(has_account_prefix(*rules.revenue_accounts) & is_credit())
    posted = _join_posted_headers(sales, exclude_soft_deleted(headers), rules).filter(
        local_amount() > 0
    )
    return posted.withColumn("product_line", accounting.product_line(col("account_id")))


def revenue_by_product(
    lines: DataFrame, headers: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Aggregate revenue by product line, company, cost center and period."""
    revenue = F.sum(local_amount())
    line_count = count("*")
    return (
        get_revenue_lines(lines, headers, rules)
        .groupBy(
            "product_line",
            accounting.product_name(col("product_line")).alias("product_name"),
            "company_code",
            "cost_center",
            "fiscal_year",
            "fiscal_period",
            "posting_month",
        )
        .agg(
            whole_units(revenue).alias("revenue_vnd"),
            line_count.alias("num_line_items"),
            count_distinct("txn_id").alias("num_transactions"),
            rounded_ratio(revenue, line_count, 0).alias("avg_revenue_per_line"),
            F.max("_updated_at").alias(SOURCE_UPDATED_AT),
        )
    )


def filter_unpaid_invoices(invoices: DataFrame) -> DataFrame:
    """Return the unpaid, non-deleted silver invoices that feed the aging marts."""
    return exclude_soft_deleted(invoices).filter(accounting.is_unpaid())


_AGING_MEASURES = (
    "aging_bucket",
    "invoice_month",
    "num_invoices",
    "total_outstanding_vnd",
    "total_invoiced_vnd",
    "total_paid_vnd",
    "avg_overdue_days",
    "max_overdue_days",
)


def _aggregate_aging(invoices: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate unpaid invoices so that high-volume partners don't skew later joins."""
    invoiced = F.sum(local_amount())
    paid = F.sum("paid_amount")
    avg_overdue_days = rounded_ratio(F.sum("overdue_days"), count("overdue_days"), 1)
    return (
        filter_unpaid_invoices(invoices)
        .groupBy(*group_keys, "aging_bucket", "invoice_month")
        .agg(
            count("*").alias("num_invoices"),
            whole_units(F.sum("outstanding_vnd")).alias("total_outstanding_vnd"),
            whole_units(invoiced).alias("total_invoiced_vnd"),
            whole_units(paid).alias("total_paid_vnd"),
            avg_overdue_days.cast("decimal(18,1)").alias("avg_overdue_days"),
            F.max("overdue_days").alias("max_overdue_days"),
            rounded_percent(paid, invoiced).alias("paid_pct"),
            F.max("updated_at").alias(SOURCE_UPDATED_AT),
        )
    )


def receivables_aging(receivables: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate open receivables by customer, sales channel, aging bucket and invoice month."""
    customer_dim = exclude_soft_deleted(customers).select(
        "customer_id", *CUSTOMER_COLUMNS
    )
    aging = _aggregate_aging(receivables, ["customer_id", "sales_channel"])
    return lookup(aging, customer_dim, "customer_id").select(
        "customer_id",
        "customer_name",
        "customer_type",
        "sales_channel",
        "sales_region",
        "province",
        *_AGING_MEASURES,
        whole_units(col("credit_limit")).alias("credit_limit"),
        col("paid_pct").alias("collection_rate_pct"),
        SOURCE_UPDATED_AT,
    )


def payables_aging(payables: DataFrame, vendors: DataFrame) -> DataFrame:
    """Aggregate open payables by vendor, aging bucket and invoice month."""
    vendor_dim = exclude_soft_deleted(vendors).select("vendor_id", *VENDOR_COLUMNS)
    return lookup(
        _aggregate_aging(payables, ["vendor_id"]), vendor_dim, "vendor_id"
    ).select(
        *vendor_dim.columns, *_AGING_MEASURES, col("paid_pct").alias("payment_rate_pct")
    )


def _aggregate_budget_and_actuals(
    budget: DataFrame, posted: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Sum ``budget`` and ``actual`` per group, using a union in place of a full outer join."""
    budget_amounts = (
        budget.withColumnsRenamed(
            {"month": "fiscal_period", "account_code": "gl_account"}
        )
        .select(*group_keys, "budget_amount")
        .dropna(subset=list(group_keys))
    )
    actual_amounts = (
        posted.filter(is_debit())
        .withColumnRenamed("account_id", "gl_account")
        .select(*group_keys, local_amount().alias("spent_amount"))
    )
    return (
        union_all([budget_amounts, actual_amounts])
        .groupBy(*group_keys)
        .agg(
            total("budget_amount").alias("budget"),
            total("spent_amount").alias("actual"),
        )
    )


def budget_vs_actual(
    budget: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    rules: RuleSet = STANDARD_RULES,
) -> DataFrame:
    """Compare budget with actual expenses by cost center and period.

    Non-deleted expense lines are included even if their header is soft-deleted.
    """
    group_keys = ["cost_center", "fiscal_year", "fiscal_period"]
    actual = col("actual")
    budgeted = col("budget")
    posted = _join_posted_headers(lines.filter(has_account_prefix("6")), headers, rules)
    return _aggregate_budget_and_actuals(budget, posted, group_keys).withColumns(
        {
            "variance_vnd": actual - budgeted,
            "status_flag": accounting.budget_status(actual, budgeted),
            "completion_pct": rounded_percent(actual, budgeted),
        }
    )


def budget_vs_actual_by_account(
    budget: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    rules: RuleSet = STANDARD_RULES,
    tolerance: Decimal = BUDGET_TOLERANCE,
) -> DataFrame:
    """Compare budget with debits by cost center, account and period, using a tolerance band."""
    group_keys = ["cost_center", "gl_account", "fiscal_year", "fiscal_period"]
    actual = whole_units(col("actual"))
    budgeted = whole_units(col("budget"))
    posted = _join_posted_headers(
        lines.filter(has_account_prefix("6", "7")), exclude_soft_deleted(headers), rules
    )
    return (
        _aggregate_budget_and_actuals(budget, posted, group_keys)
        .dropna(subset=group_keys)
        .select(
            *group_keys,
            budgeted.alias("budgeted_amount_vnd"),
            actual.alias("actual_amount_vnd"),
            (actual - budgeted).alias("variance_vnd"),
            rounded_percent(actual, budgeted).alias("achievement_pct"),
            accounting.budget_status(actual, budgeted, tolerance).alias("status_flag"),
        )
    )


def trial_balance(
    lines: DataFrame, headers: DataFrame, rules: RuleSet = STANDARD_RULES
) -> DataFrame:
    """Sum debits and credits by account, company and period."""
    debit = total(local_amount(), is_debit())
    credit = total(local_amount(), is_credit())
    return (
        _join_posted_headers(lines, exclude_soft_deleted(headers), rules)
        .groupBy("account_id", *_PERIOD_COLUMNS)
        .agg(
            whole_units(debit).alias("total_debit_vnd"),
            whole_units(credit).alias("total_credit_vnd"),
            count("*").alias("num_line_items"),
            whole_units(debit - credit).alias("net_balance_vnd"),
        )
    )


def cash_flow_summary(headers: DataFrame) -> DataFrame:
    """Sum posted documents by company, period and flow category, without currency conversion."""
    debit = F.sum("total_debit")
    credit = F.sum("total_credit")
    return (
        exclude_soft_deleted(headers)
        .filter(is_posted())
        .groupBy(
            *_PERIOD_COLUMNS,
            accounting.flow_category(col("doc_type")).alias("flow_category"),
        )
        .agg(
            count("*").alias("num_transactions"),
            whole_units(debit).alias("total_debit_vnd"),
            whole_units(credit).alias("total_credit_vnd"),
            whole_units(credit - debit).alias("net_flow_vnd"),
        )
    )


def dq_monitoring(*quarantines: DataFrame) -> DataFrame:
    """Count quarantined messages by source table, first error and quarantine timestamp."""
    group_keys = ("_source_table", "_error_type", "_error_column", "_quarantined_at")
    return (
        union_all(df.select(*group_keys) for df in quarantines)
        .groupBy(*group_keys)
        .count()
        .select(
            col("_source_table").alias("source_table"),
            col("_error_type").alias("error_type"),
            col("_error_column").alias("error_column"),
            utc_date("_quarantined_at").alias("quarantine_date"),
            format_utc_timestamp("_quarantined_at").alias("quarantine_timestamp"),
            col("count").alias("error_count"),
        )
    )
