"""Exchange rate feed: publish quotes, clamp them to a corridor and build their daily history."""

import logging
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    month,
    schema_of_variant,
    sequence,
    struct,
    substring,
    try_parse_json,
    variant_get,
    when,
    year,
)

from tallylake.functions.accounting import FOREIGN_CURRENCIES, LOCAL_CURRENCY
from tallylake.functions.mappings import translate
from tallylake.functions.money import rounded_percent, rounded_ratio
from tallylake.functions.times import iso_text, parse_date, utc_date
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import VERSION
from tallylake.operators.frames import expand_struct_once
from tallylake.plans.exclusive import overwrite_with_lock, table_write_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.endpoints import Endpoint, to_json_object, publish
from tallylake.sources.inputs import POSITION_COLUMNS
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.sources.storage import checkpoint
from tallylake.sources.topics import FX_RATES, MONEY, RATE

log = logging.getLogger(__name__)

# The central bank's official rates, in VND per unit.
OFFICIAL_RATES = {
    "USD": Decimal("25088"),
    "EUR": Decimal("27180"),
    "JPY": Decimal("163.5"),
    "SGD": Decimal("18650"),
}
# Fraction of the market rate that banks subtract when buying and add when selling.
BANK_SPREADS = {
    "USD": Decimal("0.005"),
    "EUR": Decimal("0.008"),
    "JPY": Decimal("0.006"),
    "SGD": Decimal("0.010"),
}
FALLBACK_VND_PER_USD = 25000
RATE_TOLERANCE = Decimal("0.05")


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse poll responses, adding ``succeeded`` and one column per currency in units per USD."""

    def get_field(path: str) -> Column:
        return variant_get("body", path, "variant")

    def extract_rate(currency: str) -> Column:
        value = get_field(f"$.conversion_rates.{currency}")
        is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
        return when(is_number, value.try_cast("decimal(24,10)")).alias(currency)

    has_rates = schema_of_variant(get_field("$.conversion_rates")).startswith("OBJECT")
    succeeded = has_rates & (get_field("$.result").try_cast("string") == "success")
    currencies = (LOCAL_CURRENCY, *FOREIGN_CURRENCIES)
    fields = struct(
        succeeded.eqNullSafe(True).alias("succeeded"), *map(extract_rate, currencies)
    )
    parsed = polls.withColumn("body", try_parse_json("response"))
    return parsed.select(*polls.columns, expand_struct_once(fields))


def extract_quotes(polls: DataFrame) -> DataFrame:
    """Return one quote per successful poll and currency with a usable rate.

    Expects the output of ``parse_polls``.
    """
    vnd_per_usd = coalesce(LOCAL_CURRENCY, lit(FALLBACK_VND_PER_USD))

    def build_quote(currency: str) -> Column:
        cross_rate = when(
            col(currency) > 0, rounded_ratio(vnd_per_usd, col(currency), 2)
        )
        rate = vnd_per_usd if currency == "USD" else cross_rate
        return struct(
            lit(currency).alias("quote_currency"), rate.try_cast(RATE).alias("rate")
        )

    currency = col("quote_currency")
    rate = col("rate")
    spread = translate(currency, BANK_SPREADS)
    official_rate = translate(currency, OFFICIAL_RATES)
    rate_date = utc_date("polled_at")
    iso_timestamp = iso_text("polled_at")
    date_hour = F.translate(substring(iso_timestamp, 1, 13), "T-", "_")
    return (
        polls.filter("succeeded")
        .select(
            "poll_id", "polled_at", inline(array(*map(build_quote, FOREIGN_CURRENCIES)))
        )
        .filter(rate.isNotNull())
        .withColumns(
            {
                "message_key": concat_ws("_", lit("FX"), currency, date_hour),
                "currency_pair": concat_ws("/", lit(LOCAL_CURRENCY), currency),
                "base_currency": lit(LOCAL_CURRENCY),
                "vnd_per_unit": rate,
                "bank_buying_rate": (rate - rate * spread).cast(MONEY),
                "bank_selling_rate": (rate + rate * spread).cast(MONEY),
                "sbv_reference": official_rate.cast(MONEY),
                "deviation_pct": rounded_percent(
                    rate - official_rate, official_rate, 4
                ).cast(RATE),
                "rate_date": rate_date,
                "rate_time": substring(iso_timestamp, 12, 8),
                "timestamp": iso_timestamp,
                "source": lit("RATE_SERVICE"),
                "fiscal_year": year(rate_date),
                "fiscal_period": month(rate_date),
            }
        )
    )


def fx_rate_publish(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    sink: Endpoint | None = None,
) -> DataFrame:
    """Convert USD-based rate responses to local currency quotes and publish them.

    Failed polls publish nothing and are written to the quarantine table ``fx_polls``. Delivery
    is at-least-once: a poll is marked as processed only after its quotes are published, so a
    failure between the two steps causes them to be resent.
    """
    lake = Lakehouse(spark, input_dir, settings)
    polls = lake.text_input("fx_polls")
    state_table = lake.monthly_log("state", "handled_fx_polls")
    quarantine_table = KeyPartitionedTable(spark, lake.path("quarantine", "fx_polls"))
    with table_write_lock(lake, quarantine_table.path):
        if (processed_polls := state_table.read()) is not None:
            polls = polls.join(processed_polls, "poll_id", "left_anti")
        polls = checkpoint(parse_polls(polls))
        failed_polls = polls.filter("NOT succeeded").select(
            "poll_id", "polled_at", "response"
        )
        if count := quarantine_table.append_absent(failed_polls, ["poll_id"]):
            log.warning("%d polls of the rate service failed", count)

        quotes = checkpoint(extract_quotes(polls))
        sink = sink or lake.outbox(FX_RATES.name)
        message = to_json_object(list(FX_RATES.fields))
        publish(quotes, col("message_key"), message, FX_RATES.name, sink)
        state_table.append(polls.select("poll_id"))
    return quotes.select(
        "poll_id",
        "quote_currency",
        "message_key",
        "vnd_per_unit",
        "bank_buying_rate",
        "bank_selling_rate",
        "sbv_reference",
        "deviation_pct",
        "rate_date",
        "fiscal_year",
        "fiscal_period",
    )


def fx_corridor_clamp(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clamp each quote to within 5% of its official rate and flag the clamped quotes."""
    lake = Lakehouse(spark, input_dir, settings)
    rate = col("vnd_per_unit")
    official_rate = coalesce("sbv_reference", "vnd_per_unit")
    capped_rate = least(rate, official_rate * lit(1 + RATE_TOLERANCE))
    clamped_rate = greatest(capped_rate, official_rate * lit(1 - RATE_TOLERANCE))
    return (
        lake.changes(FX_RATES, "quote_currency", "vnd_per_unit", "sbv_reference")
        .dropna(subset=["quote_currency", "vnd_per_unit"])
        .select(
            *POSITION_COLUMNS,
            col("quote_currency").alias("currency"),
            rate.alias("rate_vnd"),
            official_rate.alias("reference_rate"),
            clamped_rate.cast(MONEY).alias("clamped_rate"),
            (clamped_rate != rate).alias("was_clamped"),
        )
        .distinct()
    )


def _read_valid_quotes(lake: Lakehouse) -> DataFrame:
    """Read quotes that have a currency, a positive rate and a valid date in the reporting period."""
    rate_date = parse_date(col("rate_date"), "yyyy-MM-dd")
    return (
        lake.changes(
            FX_RATES, "quote_currency", "vnd_per_unit", "rate_date", "rate_time"
        )
        .filter("quote_currency IS NOT NULL AND vnd_per_unit > 0")
        .filter(rate_date.between(lake.settings.first_day, lake.today))
        .select(
            col("quote_currency").alias("currency"),
            rate_date.alias("close_date"),
            "rate_time",
            VERSION,
            col("vnd_per_unit").alias("rate"),
        )
    )


def _latest_rate() -> Column:
    return max_by("rate", struct("close_date", "rate_time", VERSION))


def get_closing_rates(lake: Lakehouse) -> DataFrame:
    """Return each currency's ``closing_rate`` as of today, the last entry in its daily history."""
    return (
        _read_valid_quotes(lake)
        .groupBy("currency")
        .agg(_latest_rate().alias("closing_rate"))
    )


def fx_daily_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the daily rate history, forward-filling the closing rate on days without quotes."""
    lake = Lakehouse(spark, input_dir, settings)
    daily_rates = (
        _read_valid_quotes(lake)
        .distinct()
        .groupBy("currency", "close_date")
        .agg(
            F.count("*").alias("quotes"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            _latest_rate().alias("close_rate"),
        )
    )
    # After aggregation, each window partition is bounded to one row per calendar day.
    next_quote_date = lead("close_date").over(
        Window.partitionBy("currency").orderBy("close_date")
    )
    has_quotes = col("rate_date") == col("close_date")
    history = (
        daily_rates.withColumn(
            "until", coalesce(date_sub(next_quote_date, 1), lit(lake.today))
        )
        .withColumn("rate_date", explode(sequence("close_date", "until")))
        .select(
            "currency",
            "rate_date",
            when(has_quotes, col("quotes")).otherwise(0).alias("quotes"),
            when(has_quotes, col("low_rate")).alias("low_rate"),
            when(has_quotes, col("high_rate")).alias("high_rate"),
            "close_rate",
            "close_date",
        )
    )
    return overwrite_with_lock(lake, "derived", "fx_daily_history", history)
