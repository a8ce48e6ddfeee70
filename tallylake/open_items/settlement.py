"""Match ledger payments to invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from tallylake.functions.money import to_money, total
from tallylake.lakehouse import Lakehouse
from tallylake.ledgers import (
    AR,
    by_control_account,
    read_current_items,
    read_posted_lines,
)
from tallylake.operators.graphs import connected_components
from tallylake.operators.joins import lookup
from tallylake.plans.exclusive import overwrite_with_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.storage import checkpoint

# Join key between payments and invoices.
MATCH_KEY = ["ledger", "partner_id", "invoice_no"]


def get_payment_lines(lake: Lakehouse) -> DataFrame:
    """Return the posted receipt and outgoing payment lines that reduce a control account."""
    fields = ["amount", "assignment", "customer_id", "vendor_id"]
    return (
        read_posted_lines(lake, fields, ["doc_type", "posting_date"])
        .filter(col("debit_credit") == by_control_account(lambda sub: sub.payment_side))
        .filter(col("doc_type") == by_control_account(lambda sub: sub.payment_doc_type))
        .select(
            by_control_account(lambda sub: sub.name).alias("ledger"),
            by_control_account(lambda sub: col(sub.partners.key)).alias("partner_id"),
            col("assignment").alias("invoice_no"),
            "txn_id",
            "amount",
            "posting_date",
        )
    )


def settle_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each item's settled amount and status from its matching payments.

    If several items share a match key, payments are applied to the lowest ``item_id``.
    """
    payment_totals = (
        payments.filter("amount IS NOT NULL")
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("payments"),
            total("amount").alias("settled"),
            F.max("posting_date").alias("last_paid"),
        )
    )
    target_items = items.groupBy(*MATCH_KEY).agg(F.min("item_id").alias("item_id"))
    paid_items = payment_totals.join(target_items, MATCH_KEY).drop(
        "partner_id", "invoice_no"
    )

    settled = zeroifnull("settled")
    remaining = to_money(col("amount") - settled)
    status = (
        when(isnull("payments"), "OPEN")
        .when(remaining <= 0, "PAID")
        .otherwise("PARTIAL")
    )
    return items.join(paid_items, ["ledger", "item_id"], "left").select(
        "ledger",
        "item_id",
        "invoice_no",
        zeroifnull("payments").alias("payments"),
        settled.alias("settled_amount"),
        remaining.alias("remaining_amount"),
        status.alias("new_status"),
        when(status == "PAID", col("last_paid")).alias("cleared_date"),
    )


def settle_open_items(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the stored items with their settled amount, status and cleared date.

    Values are fully recomputed from the ledger rather than updated incrementally, so reruns
    never apply a payment twice and voided payments are reversed.
    """
    lake = Lakehouse(spark, input_dir, settings)
    items = checkpoint(read_current_items(lake, "invoice_no", "amount"))
    return overwrite_with_lock(
        lake, "derived", "settled_items", settle_items(items, get_payment_lines(lake))
    )


def group_receipts(payments: DataFrame) -> DataFrame:
    """Assign each receipt to a connected component of receipts linked by shared invoices."""
    amount = total("amount").alias("amount")
    allocations = checkpoint(payments.groupBy("txn_id", "invoice_no").agg(amount))
    # Link each receipt to its invoice's lowest txn_id (the anchor) to avoid generating all pairs.
    anchors = allocations.groupBy("invoice_no").agg(F.min("txn_id").alias("anchor"))
    edges = checkpoint(lookup(allocations, anchors, "invoice_no", "inner"))
    components = connected_components(edges.selectExpr("txn_id AS a", "anchor AS b"))

    # Count each invoice only on its anchor receipt, so it is counted once per group.
    invoice_count = count_if(col("anchor") == col("txn_id")).alias("invoices")
    receipts = edges.groupBy("txn_id").agg(invoice_count, amount)
    members = receipts.join(
        components.withColumnRenamed("node", "txn_id"), "txn_id", "left"
    )
    members = members.withColumn("group_id", coalesce("least", "txn_id"))
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_receipts"),
        F.sum("invoices").alias("group_invoices"),
        total("amount").alias("group_amount"),
    )
    return lookup(
        members.select("txn_id", "group_id"), group_totals, "group_id", "inner"
    )


def clearing_groups(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group customer receipts and the invoices they pay into sets to be reconciled together."""
    payments = get_payment_lines(Lakehouse(spark, input_dir, settings))
    return group_receipts(
        payments.filter(col("ledger") == AR.name).filter("invoice_no <> ''")
    )
