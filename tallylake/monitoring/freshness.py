"""Freshness SLA checks for the bronze, silver and gold layers."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tallylake.concurrency import run_in_parallel
from tallylake.functions.money import rounded_ratio
from tallylake.functions.times import MICROS_PER_MINUTE
from tallylake.gold.build import prepare_gold, read_mart
from tallylake.gold.catalog import AR_AGING, REVENUE_BY_PRODUCT, Mart
from tallylake.gold.marts import SOURCE_UPDATED_AT
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.read import all_rows
from tallylake.silver.tables import TRANSACTIONS
from tallylake.sources.topics import HEADERS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FreshnessSla:
    """Maximum allowed age of a table's latest timestamp.

    ``times`` returns the table's timestamps as a single-column DataFrame.
    """

    table_name: str
    minutes: int
    times: Callable[[Lakehouse], DataFrame]


def _get_bronze_ingest_times(lake: Lakehouse) -> DataFrame:
    return lake.input(HEADERS.table).select("ingested_at")


def _get_silver_ingest_times(lake: Lakehouse) -> DataFrame:
    return all_rows(lake, TRANSACTIONS.only(), "_ingested_at").select("_ingested_at")


def _get_mart_source_times(mart: Mart, lake: Lakehouse) -> DataFrame:
    """Return the source update times as of the mart's build; the latest defines its freshness."""
    prepare_gold(lake, [mart])
    return read_mart(lake, mart).select(SOURCE_UPDATED_AT)


FRESHNESS_SLAS = (
    FreshnessSla("transactions_bronze", 5, _get_bronze_ingest_times),
    FreshnessSla("silver_transactions", 20, _get_silver_ingest_times),
    FreshnessSla(
        "gold_revenue_by_product",
        35,
        partial(_get_mart_source_times, REVENUE_BY_PRODUCT),
    ),
    FreshnessSla("gold_ar_aging", 35, partial(_get_mart_source_times, AR_AGING)),
)


def _check_sla(
    lake: Lakehouse, level: FreshnessSla
) -> tuple[str, int, int | None, bool]:
    """Query a table's latest timestamp in its own job, so a read failure affects only its row."""
    try:
        timestamps = level.times(lake).toDF("time")
        (latest_micros,) = timestamps.agg(unix_micros(F.max("time"))).first()
    except Exception:
        log.exception("%s could not be read", level.table_name)
        return level.table_name, level.minutes, None, False
    return level.table_name, level.minutes, latest_micros, True


def freshness_sla_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each monitored table as OK, SLA_BREACH, NO_DATA or ERROR (unreadable)."""
    lake = Lakehouse(spark, input_dir, settings)
    results = create_local_df(
        spark,
        run_in_parallel(spark, partial(_check_sla, lake), FRESHNESS_SLAS),
        "table_name string, sla_minutes int, latest bigint, readable boolean",
    )
    lag = unix_micros(lit(lake.now)) - col("latest")
    minute = lit(MICROS_PER_MINUTE)
    status = (
        when(~col("readable"), "ERROR")
        .when(lag.isNull(), "NO_DATA")
        .when(lag <= col("sla_minutes") * minute.cast("bigint"), "OK")
        .otherwise("SLA_BREACH")
    )
    lag_minutes = coalesce(rounded_ratio(lag, minute, 1), lit(-1))
    return results.select(
        "table_name",
        "sla_minutes",
        timestamp_micros("latest").alias("latest_time"),
        lag_minutes.cast("decimal(18,1)").alias("lag_minutes"),
        status.alias("status"),
        bool_and(status == "OK").over(Window.partitionBy()).alias("all_ok"),
    )
