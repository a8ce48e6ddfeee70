"""Due date reports: oldest open items, historical month-end aging and cash flow forecast."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    last_day,
    lead,
    lit,
    row_number,
    timestamp_millis,
    trunc,
)

from tallylake.functions.accounting import aging_bucket, is_unpaid, outstanding_amount
from tallylake.functions.money import total
from tallylake.functions.times import (
    start_of_day_epoch_millis,
    month_starts,
    utc_date,
    week_start,
)
from tallylake.lakehouse import Lakehouse
from tallylake.ledgers import AP, AR, Subledger, union_subledgers, read_silver_items
from tallylake.operators.changes import newest_per_key
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.topics import RECEIVABLES


def oldest_open_items(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    per_ledger: int = 500
) -> DataFrame:
    """List the open receivables and open payables with the earliest due dates."""
    lake = Lakehouse(spark, input_dir, settings)
    fields = ("invoice_no", "due_date", "amount", "paid_amount", "currency")

    def get_oldest_items(subledger: Subledger) -> DataFrame:
        item_key = subledger.invoices.key
        partner_key = subledger.partners.key
        order_cols = [asc_nulls_last("due_date"), asc(item_key)]
        rank = row_number().over(Window.orderBy(*order_cols))
        # Limit before ranking: each task keeps its local top N and only the final rows are ranked.
        return (
            lake.current(subledger.invoices.topic, partner_key, "status", *fields)
            .filter("status IN ('OPEN', 'PARTIAL')")
            .orderBy(*order_cols)
            .limit(per_ledger)
            .select(item_key, rank.alias("item_rank"), partner_key, *fields)
        )

    return union_subledgers(get_oldest_items)


def ar_aging_month_ends(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct receivables aging as of each month end from the CDC history."""
    lake = Lakehouse(spark, input_dir, settings)
    first_month = lake.settings.first_day.replace(day=1)
    this_month = lake.today.replace(day=1)
    change_ts_ms = col("_cdc_ts_ms")
    next_month = add_months(lit(this_month), 1)
    effective_from = greatest(change_ts_ms, start_of_day_epoch_millis(lit(first_month)))
    fields = ("customer_id", "currency", "due_date", "amount", "paid_amount", "status")
    changes = (
        lake.changes(RECEIVABLES, "ar_id", *fields)
        .filter(
            isnotnull("ar_id") & (change_ts_ms < start_of_day_epoch_millis(next_month))
        )
        .withColumn("month", trunc(utc_date(timestamp_millis(effective_from)), "month"))
    )
    # With one version per invoice and month, the number of months bounds each window partition.
    versions = newest_per_key(
        changes, ["ar_id", "month"], [*fields, "_is_deleted"]
    ).withColumn(
        "replaced_in",
        coalesce(
            lead("month").over(Window.partitionBy("ar_id").orderBy("month")), next_month
        ),
    )
    effective_months = month_starts(col("month"), date_sub("replaced_in", 1))
    month_end = last_day("in_effect")
    return (
        versions.filter(~col("_is_deleted") & is_unpaid() & (outstanding_amount() > 0))
        .withColumn("in_effect", explode(effective_months))
        .groupBy(
            month_end.alias("month_end"),
            "currency",
            aging_bucket(datediff(month_end, "due_date")).alias("aging_bucket"),
        )
        .agg(
            count("*").alias("num_invoices"),
            count_distinct("customer_id").alias("num_customers"),
            total(outstanding_amount()).alias("outstanding_amount"),
        )
    )


def cash_due_forecast(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast weekly cash flow per currency. Overdue items are assigned to the current week."""
    lake = Lakehouse(spark, input_dir, settings)
    outstanding = col("outstanding_amount")
    ledger = col("ledger")
    expected_date = greatest("due_date", lit(lake.today))
    cumulative_window = Window.partitionBy("currency").orderBy("week_start")
    return (
        read_silver_items(lake, "status", "currency", "due_date", "outstanding_amount")
        .filter(is_unpaid() & (outstanding > 0))
        .groupBy("currency", week_start(expected_date).alias("week_start"))
        .agg(
            total(outstanding, ledger == AR.name).alias("inflow"),
            total(outstanding, ledger == AP.name).alias("outflow"),
        )
        .withColumn("net_flow", col("inflow") - col("outflow"))
        .withColumn("cumulative_net", F.sum("net_flow").over(cumulative_window))
    )
