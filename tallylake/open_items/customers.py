"""Credit control: customer credit exposure and payment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    median,
    min_by,
    when,
)

from tallylake.functions.accounting import is_unpaid
from tallylake.functions.money import percent, total
from tallylake.lakehouse import Lakehouse
from tallylake.operators.joins import lookup
from tallylake.operators.ordered import RunningSum, with_running_columns
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.read import live_rows
from tallylake.silver.tables import CUSTOMERS, RECEIVABLES


def credit_limit_exposure(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each customer's exposure to their credit limit and find the first invoice over it."""
    lake = Lakehouse(spark, input_dir, settings)
    columns = (
        "ar_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "status",
        "outstanding_vnd",
    )
    outstanding = col("outstanding_vnd")
    limit = col("credit_limit")
    invoices = live_rows(lake, RECEIVABLES, *columns).filter(
        is_unpaid() & (outstanding > 0)
    )
    limits = live_rows(lake, CUSTOMERS, "customer_id", "credit_limit")

    order_cols = ["undated", "invoice_date", "ar_id"]
    running_totals = with_running_columns(
        lookup(invoices, limits, "customer_id").withColumn(
            "undated", isnull("invoice_date")
        ),
        by=["customer_id"],
        order=order_cols,
        owed_so_far=RunningSum(outstanding),
    )
    # The running total is increasing, so its minimum above the limit marks the first breach.
    total_over_limit = when(col("owed_so_far") > limit, col("owed_so_far"))
    return running_totals.groupBy("customer_id").agg(
        count("*").alias("open_invoices"),
        total(outstanding).alias("exposure_vnd"),
        total(outstanding, col("due_date") < lake.today).alias("overdue_vnd"),
        F.max(limit).alias("credit_limit"),
        percent(total(outstanding), F.max(limit)).alias("utilization_pct"),
        min_by("ar_id", total_over_limit).alias("breach_ar_id"),
    )


def customer_payment_behaviour(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute days to pay, days late and the on-time payment rate for each customer.

    The median is exact. Spark keeps a count per distinct value, and the values are whole days,
    so the aggregation state is bounded by the date range rather than the number of invoices.
    """
    lake = Lakehouse(spark, input_dir, settings)
    date_cols = ["invoice_date", "due_date", "cleared_date"]
    days_late = datediff("cleared_date", "due_date")
    return (
        live_rows(lake, RECEIVABLES, "customer_id", "status", *date_cols)
        .filter("status = 'PAID'")
        .dropna(subset=date_cols)
        .groupBy("customer_id")
        .agg(
            count("*").alias("paid_invoices"),
            avg(datediff("cleared_date", "invoice_date")).alias("mean_days_to_pay"),
            median(days_late).alias("median_days_late"),
            F.max(days_late).alias("max_days_late"),
            percent(count_if(days_late <= 0), count("*")).alias("on_time_pct"),
        )
    )
