"""Value-level controls: amount outliers, booked exchange rates and due dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, expr

from tallylake.functions.accounting import FOREIGN_CURRENCIES, local_amount, term_days
from tallylake.functions.money import percent
from tallylake.functions.times import parse_utc_time
from tallylake.lakehouse import Lakehouse
from tallylake.ledgers import read_current_items, union_subledgers
from tallylake.operators.changes import VERSION, newest_per_key
from tallylake.operators.joins import lookup
from tallylake.operators.medians import lower_medians
from tallylake.operators.ordered import as_of_join
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.read import live_rows
from tallylake.silver.tables import GENERAL_LEDGER
from tallylake.sources.storage import checkpoint
from tallylake.sources.topics import FX_RATES, HEADERS


def ledger_amount_outliers(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    factor: int = 10
) -> DataFrame:
    """List the ledger lines above ``factor`` times the exact median of their account and side."""
    lake = Lakehouse(spark, input_dir, settings)
    group_cols = ["account_id", "debit_credit"]
    lines = checkpoint(
        live_rows(lake, GENERAL_LEDGER, "gl_id", *group_cols, "amount", "amount_vnd")
        .select("gl_id", *group_cols, local_amount().alias("value_vnd"))
        .filter("account_id IS NOT NULL AND value_vnd > 0")
    )
    value = col("value_vnd")
    median = col("median")
    return (
        lookup(
            lines,
            lower_medians(lines, group_cols, "value_vnd"),
            group_cols,
            "inner",
            match_nulls=True,
        )
        .filter(value > median * factor)
        .select(
            *lines.columns,
            median.alias("median_vnd"),
            col("group_size").alias("group_lines"),
            (value.cast("double") / median.cast("double")).alias("times_median"),
        )
    )


def posting_rate_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each foreign-currency document's booked rate with the market rate at entry time."""
    lake = Lakehouse(spark, input_dir, settings)
    is_foreign = col("currency").isin(*FOREIGN_CURRENCIES)
    headers = lake.current(HEADERS, "currency", "entry_date", "exchange_rate").filter(
        is_foreign
    )
    rate_updates = (
        lake.changes(FX_RATES, "quote_currency", "vnd_per_unit", "timestamp")
        .select(
            col("quote_currency").alias("currency"),
            parse_utc_time(col("timestamp")).alias("quoted_at"),
            col("vnd_per_unit").alias("market_rate"),
            VERSION,
        )
        .filter(is_foreign & expr("market_rate > 0 AND quoted_at IS NOT NULL"))
    )
    quotes = newest_per_key(rate_updates, ["currency", "quoted_at"], ["market_rate"])
    booked_rate = col("exchange_rate")
    market_rate = col("market_rate")
    return as_of_join(
        headers,
        quotes,
        by=["currency"],
        row_time="entry_date",
        fact_time="quoted_at",
        key="txn_id",
    ).select(
        "txn_id",
        "currency",
        "entry_date",
        booked_rate.alias("booked_rate"),
        "market_rate",
        "quoted_at",
        percent(booked_rate - market_rate, market_rate).alias("deviation_pct"),
    )


def due_date_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each invoice's due date with the date derived from its partner's payment terms."""
    lake = Lakehouse(spark, input_dir, settings)
    items = read_current_items(lake, "invoice_date", "due_date")
    terms = union_subledgers(lambda sub: lake.current(sub.partners, "payment_terms"))
    net_days = term_days(col("payment_terms"))
    expected_due_date = date_add("invoice_date", net_days)
    return lookup(items, terms, ["ledger", "partner_id"]).select(
        "ledger",
        "item_id",
        "partner_id",
        "payment_terms",
        net_days.alias("term_days"),
        expected_due_date.alias("expected_due_date"),
        "due_date",
        datediff("due_date", expected_due_date).alias("days_off"),
    )
