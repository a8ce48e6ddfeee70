"""Quality gates between silver and gold: an error rate threshold and header expectations."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    grouping,
    lit,
    when,
    zeroifnull,
)

from tallylake.concurrency import run_in_parallel
from tallylake.functions.money import percent
from tallylake.lakehouse import Lakehouse
from tallylake.operators.expectations import (
    Expectation,
    at_least_zero,
    in_set,
    not_null,
    validate,
)
from tallylake.operators.frames import union_with_label, union_all
from tallylake.plans.exclusive import table_write_lock
from tallylake.settings import DEFAULT_MAX_ERROR_PCT, DEFAULTS, Settings
from tallylake.silver.load import prepare_silver, silver_table
from tallylake.silver.read import all_rows, live_rows, quarantine
from tallylake.silver.tables import VALIDATED_KEY_ONLY_TABLES, TRANSACTIONS, SilverTable
from tallylake.sources.storage import checkpoint

log = logging.getLogger(__name__)


def build_header_suite(statuses: Sequence[str]) -> list[Expectation]:
    return [
        not_null("txn_id"),
        not_null("company_code"),
        in_set("status", statuses),
        at_least_zero("total_debit"),
        at_least_zero("total_credit"),
    ]


def error_rates(lake: Lakehouse, max_error_pct: float) -> DataFrame:
    """Return the quarantine rate per validated table, plus a TOTAL row with the gate's result."""

    def label_rows(table: SilverTable) -> DataFrame:
        """Label rows by layer, adding a placeholder row so that empty tables are reported too."""
        layers = {
            "silver": all_rows(lake, table).select(),
            "quarantine": quarantine(lake, table).select(),
            "none": lake.spark.range(1, numPartitions=1).select(),
        }
        return union_with_label("layer", layers).withColumn("source", lit(table.source))

    valid_count, error_count = (
        count_if(col("layer") == layer) for layer in ("silver", "quarantine")
    )
    error_rate = zeroifnull(percent(error_count, valid_count + error_count))
    return (
        union_all(run_in_parallel(lake.spark, label_rows, VALIDATED_KEY_ONLY_TABLES))
        .rollup("source")
        .agg(
            valid_count.alias("silver_rows"),
            error_count.alias("quarantine_rows"),
            error_rate.alias("error_rate_pct"),
            when(grouping("source") == 1, error_rate <= max_error_pct).alias("passed"),
        )
        .fillna({"source": "TOTAL"})
        .withColumnRenamed("source", "table_name")
    )


def dq_health_gate(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    max_error_pct: float = DEFAULT_MAX_ERROR_PCT,
) -> DataFrame:
    """Compute the percentage of quarantined records, and fail the gate above ``max_error_pct``."""
    lake = Lakehouse(spark, input_dir, settings)
    prepare_silver(lake, VALIDATED_KEY_ONLY_TABLES)
    return error_rates(lake, max_error_pct)


def validate_headers(lake: Lakehouse, with_source: bool = False) -> DataFrame:
    """Run the header suite on non-deleted silver rows and append the results to the history table.

    Args:
        with_source: Also run the suite on the unvalidated source headers, for comparison.
    """
    suite = build_header_suite(lake.settings.rules.document_statuses)
    projected_table = TRANSACTIONS.only(*(expectation.column for expectation in suite))
    datasets = {"silver": live_rows(lake, projected_table)}
    if with_source:
        datasets["source"] = lake.current(TRANSACTIONS.topic, *projected_table.values)
    results = union_with_label(
        "dataset", {name: validate(df, suite) for name, df in datasets.items()}
    ).withColumn(
        "suite_success", bool_and("success").over(Window.partitionBy("dataset"))
    )
    if not silver_table(lake, TRANSACTIONS).exists():
        log.warning("%s was never loaded and is not validated", TRANSACTIONS.name)
        results = results.filter("dataset <> 'silver'")

    results = checkpoint(results)
    history = lake.monthly_log("logs", "validations")
    with table_write_lock(lake, history.path):
        history.append(results.withColumn("validated_at", lit(lake.now)))
    return results


def transactions_expectation_suite(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate document headers against five expectations, before and after cleansing."""
    lake = Lakehouse(spark, input_dir, settings)
    prepare_silver(lake, [TRANSACTIONS])
    return validate_headers(lake, with_source=True)
