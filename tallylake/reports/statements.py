"""Ledger-based statements: profit and loss, VAT and revenue reach."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tallylake.functions.accounting import local_amount, signed_amount
from tallylake.functions.money import to_money, total
from tallylake.functions.times import month_key
from tallylake.gold.catalog import DOCUMENTS, LEDGER_LINES
from tallylake.gold.marts import get_revenue_lines
from tallylake.lakehouse import Lakehouse
from tallylake.ledgers import read_posted_lines
from tallylake.operators.joins import lookup
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.read import all_rows
from tallylake.sources.topics import COST_CENTERS

OUTPUT_TAX_ACCOUNT = "3331"
INPUT_TAX_ACCOUNT = "1331"

_AMOUNT_COLUMNS = ("amount", "amount_vnd")

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def profit_and_loss_rollup(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute yearly profit and loss by cost center, with plant, company and group subtotals."""
    lake = Lakehouse(spark, input_dir, settings)
    lines = read_posted_lines(
        lake, [*_AMOUNT_COLUMNS, "cost_center"], ["fiscal_year", "company_code"]
    )
    accounts = lake.input("chart_of_accounts").filter(
        "account_type IN ('REVENUE', 'EXPENSE')"
    )
    plants = lake.current(COST_CENTERS, "plant_id").toDF("cost_center", "plant_id")
    net_debits = (
        lookup(lines, accounts, "account_id", "inner")
        .groupBy("fiscal_year", "company_code", "cost_center", "account_type")
        .agg(total(signed_amount(local_amount())).alias("net_debit"))
    )

    levels = ["fiscal_year", "company_code", "plant_id", "cost_center"]
    grain = (
        when(grouping("company_code") == 1, "GROUP")
        .when(grouping("plant_id") == 1, "COMPANY")
        .when(grouping("cost_center") == 1, "PLANT")
        .otherwise("COST_CENTER")
    )
    net_debit = col("net_debit")
    account_type = col("account_type")
    return (
        lookup(net_debits, plants, "cost_center")
        .groupingSets([levels[:depth] for depth in range(1, len(levels) + 1)], *levels)
        .agg(
            grain.alias("grain"),
            total(-net_debit, account_type == "REVENUE").alias("revenue_vnd"),
            total(net_debit, account_type == "EXPENSE").alias("expense_vnd"),
            total(-net_debit).alias("profit_vnd"),
        )
        .select(
            "fiscal_year",
            "grain",
            *levels[1:],
            "revenue_vnd",
            "expense_vnd",
            "profit_vnd"
        )
    )


def vat_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute output VAT, input VAT and the amount payable per company and month."""
    lake = Lakehouse(spark, input_dir, settings)
    account = col("account_id")
    # Foreign-currency tax lines often lack a local amount, so derive it from the header's rate.
    converted = to_money(col("amount") * coalesce("exchange_rate", lit(1)))
    net_debit = signed_amount(coalesce("amount_vnd", converted))
    return (
        read_posted_lines(
            lake, _AMOUNT_COLUMNS, ["company_code", "posting_date", "exchange_rate"]
        )
        .filter(account.isin(OUTPUT_TAX_ACCOUNT, INPUT_TAX_ACCOUNT))
        .groupBy("company_code", month_key("posting_date").alias("posting_month"))
        .agg(
            total(-net_debit, account == OUTPUT_TAX_ACCOUNT).alias("output_vat_vnd"),
            total(net_debit, account == INPUT_TAX_ACCOUNT).alias("input_vat_vnd"),
            total(-net_debit).alias("payable_vnd"),
            count_distinct("txn_id").alias("num_documents"),
        )
    )


def approx_revenue_reach(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customers and documents per product line and month, with ALL totals.

    HyperLogLog sketches are built in one pass over the lines, then merged to get the totals.
    """
    lake = Lakehouse(spark, input_dir, settings)
    lines = all_rows(lake, LEDGER_LINES.also("customer_id"))
    sales = get_revenue_lines(lines, all_rows(lake, DOCUMENTS), lake.settings.rules)

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_agg(hashed, _SKETCH_BITS).alias(column)

    grain = ["product_line", "posting_month"]
    return (
        sales.filter("posting_month IS NOT NULL")
        .groupBy(*grain)
        .agg(
            count("*").alias("lines"),
            build_sketch("customer_id"),
            build_sketch("txn_id"),
        )
        .cube(*grain)
        .agg(
            F.sum("lines").alias("num_line_items"),
            hll_sketch_estimate(hll_union_agg("customer_id")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("txn_id")).alias("approx_documents"),
        )
        .fillna("ALL", grain)
    )
