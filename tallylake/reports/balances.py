"""Monthly, running and consolidated account balances over the full ledger."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from tallylake.feeds.invoices import subsidiary_invoices
from tallylake.functions.accounting import (
    is_credit,
    is_debit,
    local_amount,
    signed_amount,
)
from tallylake.functions.money import to_money, total
from tallylake.functions.times import month_key, month_starts
from tallylake.lakehouse import Lakehouse
from tallylake.ledgers import read_posted_lines
from tallylake.operators.frames import union_with_label
from tallylake.operators.joins import lookup
from tallylake.operators.ordered import (
    RunningSum,
    with_running_columns,
    row_number_in_group,
)
from tallylake.settings import DEFAULTS, Settings

ACCOUNT = ("company_code", "account_id")


def _get_posted_entries(lake: Lakehouse) -> DataFrame:
    """Return posted lines with their company, posting date and ``value`` in local currency."""
    lines = read_posted_lines(
        lake, ["amount", "amount_vnd"], ["company_code", "posting_date"]
    )
    return lines.withColumn("value", zeroifnull(local_amount()))


def account_period_balances(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the opening balance, debits, credits and closing balance per account and month."""
    lake = Lakehouse(spark, input_dir, settings)
    first_month = lit(lake.settings.first_day.replace(day=1))
    posting_date = col("posting_date")
    value = col("value")
    # Group postings before the first month under a null month to bound the rows per account.
    turnover = (
        _get_posted_entries(lake)
        .filter(posting_date <= lake.today)
        .groupBy(
            *ACCOUNT,
            when(posting_date >= first_month, trunc(posting_date, "month")).alias(
                "month"
            ),
        )
        .agg(
            total(value, is_debit()).alias("debit"),
            total(value, is_credit()).alias("credit"),
        )
    )
    month_entry = when(isnotnull("month"), struct("month", struct("debit", "credit")))
    account_months = (
        turnover.groupBy(*ACCOUNT)
        .agg(
            total(col("debit") - col("credit"), isnull("month")).alias(
                "brought_forward"
            ),
            map_from_entries(collect_list(month_entry)).alias("by_month"),
        )
        .withColumn("month", explode(month_starts(first_month, lit(lake.today))))
    )
    month_totals = try_element_at("by_month", col("month"))
    debit = zeroifnull(month_totals["debit"])
    credit = zeroifnull(month_totals["credit"])
    running_window = Window.partitionBy(*ACCOUNT).orderBy("month")
    closing_balance = col("brought_forward") + F.sum(debit - credit).over(
        running_window
    )
    return account_months.select(
        *ACCOUNT,
        month_key("month").alias("posting_month"),
        (closing_balance - debit + credit).alias("opening_vnd"),
        debit.alias("debit_vnd"),
        credit.alias("credit_vnd"),
        closing_balance.alias("closing_vnd"),
    )


def account_running_balance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each posted line with its entry number and its account's running balance."""
    entries = _get_posted_entries(Lakehouse(spark, input_dir, settings)).select(
        "gl_id", *ACCOUNT, "posting_date", signed_amount(col("value")).alias("movement")
    )
    return with_running_columns(
        entries,
        by=ACCOUNT,
        order=["posting_date", "gl_id"],
        entry_no=row_number_in_group(),
        balance=RunningSum(col("movement")),
    ).select(
        "gl_id",
        *ACCOUNT,
        "posting_date",
        "entry_no",
        to_money(col("movement")).alias("signed_vnd"),
        to_money(col("balance")).alias("balance_vnd"),
    )


def consolidated_trial_balance(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly trial balance across the main ledger and subsidiary invoices."""
    lake = Lakehouse(spark, input_dir, settings)
    invoice_entries = subsidiary_invoices(lake).selectExpr(
        "stack(2, debit_account, 'D', credit_account, 'C') AS (account_id, debit_credit)",
        "posting_date",
        "amount_vnd AS value",
    )
    entries_by_origin = {
        "ledger": _get_posted_entries(lake),
        "subsidiary": invoice_entries,
    }
    aggregations = {
        f"{origin}_{side}": total("value", (col("origin") == origin) & side_filter)
        for origin in entries_by_origin
        for side, side_filter in (("debit", is_debit()), ("credit", is_credit()))
    } | {"net_balance_vnd": total(signed_amount(col("value")))}
    balances = (
        union_with_label("origin", entries_by_origin)
        .groupBy("account_id", month_key("posting_date").alias("posting_month"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
    )
    return lookup(balances, lake.input("chart_of_accounts"), "account_id").select(
        "account_id",
        "posting_month",
        coalesce("account_type", lit("UNMAPPED")).alias("account_type"),
        *aggregations,
    )
