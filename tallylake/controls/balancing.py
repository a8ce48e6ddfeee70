"""Reconciliation controls: debits vs. credits, lines vs. headers, and invoices vs. the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit, when, zeroifnull

from tallylake.functions.accounting import is_credit, is_debit
from tallylake.functions.money import total
from tallylake.lakehouse import Lakehouse
from tallylake.ledgers import by_control_account, read_current_items, read_posted_lines
from tallylake.operators.frames import union_all
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.topics import HEADERS, LINES


def _aggregate_line_totals(lake: Lakehouse) -> DataFrame:
    return (
        lake.current(LINES, "txn_id", "debit_credit", "amount")
        .filter("txn_id IS NOT NULL")
        .groupBy("txn_id")
        .agg(
            count("*").alias("line_count"),
            total("amount", is_debit()).alias("debit_total"),
            total("amount", is_credit()).alias("credit_total"),
        )
    )


def double_entry_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find documents whose debit and credit lines don't balance."""
    return (
        _aggregate_line_totals(Lakehouse(spark, input_dir, settings))
        .withColumn("difference", col("debit_total") - col("credit_total"))
        .filter("abs(difference) >= 0.01")
    )


def header_line_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find documents with no header, no lines, or mismatched header and line totals."""
    lake = Lakehouse(spark, input_dir, settings)
    headers = lake.current(HEADERS, "total_debit", "total_credit").withColumn(
        "found", lit(True)
    )
    totals_match = expr("total_debit <=> debit_total AND total_credit <=> credit_total")
    finding = (
        when(isnull("found"), "NO_HEADER")
        .when(isnull("line_count"), "NO_LINES")
        .when(~totals_match, "TOTAL_MISMATCH")
    )
    return (
        headers.join(_aggregate_line_totals(lake), "txn_id", "full")
        .select(
            "txn_id",
            finding.alias("finding"),
            col("total_debit").alias("header_debit"),
            col("total_credit").alias("header_credit"),
            zeroifnull("debit_total").alias("line_debit"),
            zeroifnull("credit_total").alias("line_credit"),
            zeroifnull("line_count").alias("line_count"),
        )
        .filter("finding IS NOT NULL")
    )


def subledger_reconciliation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each partner's unpaid invoices against their control account balance."""
    lake = Lakehouse(spark, input_dir, settings)
    reduces_balance = col("debit_credit") == by_control_account(
        lambda sub: sub.payment_side
    )
    gl_postings = (
        read_posted_lines(lake, ["amount", "customer_id", "vendor_id"], ["currency"])
        .select(
            by_control_account(lambda sub: sub.name).alias("ledger"),
            by_control_account(lambda sub: col(sub.partners.key)).alias("partner_id"),
            "currency",
            when(reduces_balance, -col("amount"))
            .otherwise(col("amount"))
            .alias("booked"),
        )
        .filter("ledger IS NOT NULL")
    )
    invoices = read_current_items(lake, "currency", "amount", "paid_amount").withColumn(
        "unpaid", zeroifnull("amount") - zeroifnull("paid_amount")
    )
    return (
        union_all([gl_postings, invoices])
        .fillna("UNKNOWN", ["partner_id", "currency"])
        .groupBy("ledger", "partner_id", "currency")
        .agg(total("booked").alias("gl_balance"), total("unpaid").alias("item_balance"))
        .withColumn("difference", col("gl_balance") - col("item_balance"))
        .withColumn("reconciled", col("difference") == 0)
    )
