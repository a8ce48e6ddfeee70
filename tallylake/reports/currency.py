"""Currency reports: ledger conversion at the latest rates and unrealized FX gains and losses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tallylake.feeds.fx import get_closing_rates
from tallylake.functions.accounting import FOREIGN_CURRENCIES, LOCAL_CURRENCY, is_unpaid
from tallylake.functions.money import to_money, rounded_ratio
from tallylake.lakehouse import Lakehouse
from tallylake.ledgers import AR, read_silver_items
from tallylake.operators.joins import lookup
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.read import live_rows
from tallylake.silver.tables import FX_RATES
from tallylake.sources.topics import HEADERS, LINES


def ledger_local_currency(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each ledger line to local currency at the latest rate for its document currency.

    A missing rate defaults to 1, with ``rate_known`` set to false.
    """
    lake = Lakehouse(spark, input_dir, settings)
    is_local = col("currency").eqNullSafe(LOCAL_CURRENCY)
    rates = live_rows(lake, FX_RATES, "currency", "rate_vnd").filter(~is_local)
    headers = lake.current(HEADERS, "currency")
    lines = lookup(lake.current(LINES, "txn_id", "amount"), headers, "txn_id")
    rate = coalesce("rate_vnd", lit(1))
    return lookup(lines, rates, "currency").select(
        "gl_id",
        "currency",
        "amount",
        rate.alias("rate"),
        (is_local | isnotnull("rate_vnd")).alias("rate_known"),
        to_money(col("amount") * rate).alias("converted_vnd"),
    )


def fx_revaluation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Revalue unpaid foreign-currency invoices at the closing rate, with the gain or loss."""
    lake = Lakehouse(spark, input_dir, settings)
    open_items = (
        read_silver_items(
            lake, "status", "currency", "amount", "amount_vnd", "outstanding_amount"
        )
        .filter(is_unpaid() & col("currency").isin(*FOREIGN_CURRENCIES))
        .filter("amount > 0 AND outstanding_amount > 0")
    )
    outstanding = col("outstanding_amount")
    booked = rounded_ratio(col("amount_vnd") * outstanding, col("amount"), 2)
    revalued = to_money(outstanding * col("closing_rate"))
    fx_difference = col("revalued_vnd") - col("booked_vnd")
    return (
        lookup(open_items, get_closing_rates(lake), "currency")
        .select(
            "ledger",
            "item_id",
            "currency",
            "outstanding_amount",
            "closing_rate",
            booked.alias("booked_vnd"),
            revalued.alias("revalued_vnd"),
        )
        .withColumn(
            "gain_vnd",
            when(col("ledger") == AR.name, fx_difference).otherwise(-fx_difference),
        )
    )
