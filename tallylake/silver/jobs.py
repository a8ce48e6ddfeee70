"""Entry points that load silver tables and return their rows or a load report."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tallylake.concurrency import run_in_parallel
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df, union_all
from tallylake.operators.offsets import message_count
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver import tables
from tallylake.silver.load import load_table, load_tables, silver_table
from tallylake.silver.read import all_rows, receipts
from tallylake.silver.tables import SilverTable
from tallylake.silver.transform import OUTCOMES
from tallylake.sources.inputs import POSITION_COLUMNS


def load_and_read(lake: Lakehouse, table: SilverTable) -> DataFrame:
    """Incrementally load a silver table and return all its rows."""
    load_table(lake, table)
    return all_rows(lake, table)


def silver_transactions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and upsert document headers, with soft deletes."""
    return load_and_read(Lakehouse(spark, input_dir, settings), tables.TRANSACTIONS)


def silver_general_ledger(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and upsert ledger lines, with soft deletes."""
    return load_and_read(Lakehouse(spark, input_dir, settings), tables.GENERAL_LEDGER)


def silver_receivables(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert customer invoices, with outstanding amounts and aging buckets."""
    return load_and_read(Lakehouse(spark, input_dir, settings), tables.RECEIVABLES)


def silver_payables(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert vendor invoices, with outstanding amounts and aging buckets."""
    return load_and_read(Lakehouse(spark, input_dir, settings), tables.PAYABLES)


def silver_customers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert customer master data. Soft-deleted customers keep their last values."""
    return load_and_read(Lakehouse(spark, input_dir, settings), tables.CUSTOMERS)


def silver_vendors(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert vendor master data. Soft-deleted vendors keep their last values."""
    return load_and_read(Lakehouse(spark, input_dir, settings), tables.VENDORS)


def silver_fx_rates(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the latest exchange rate for each currency."""
    return load_and_read(Lakehouse(spark, input_dir, settings), tables.FX_RATES)


def silver_budget_plan(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the latest version of each budget line into that version's month partition."""
    return load_and_read(Lakehouse(spark, input_dir, settings), tables.BUDGET_PLAN)


def silver_batch_run(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all eight silver tables and report the outcomes of all messages processed so far."""
    lake = Lakehouse(spark, input_dir, settings)
    return build_load_report(lake, failed=load_tables(lake, tables.ALL_TABLES))


def build_load_report(lake: Lakehouse, failed: Collection[str] = ()) -> DataFrame:
    """Return each silver table's row counts and cumulative message counts by outcome.

    ``status`` is FAILED for tables in ``failed``, SKIPPED for those with no messages, otherwise OK.
    """

    def read_report_inputs(table: SilverTable) -> DataFrame:
        """Union the offset bitmaps, delete flags and a placeholder so empty tables are reported."""
        dfs = [
            create_local_df(lake.spark, [[None]], "_is_deleted boolean"),
            receipts(lake, table),
        ]
        if (silver_df := silver_table(lake, table).read()) is not None:
            dfs.append(silver_df.select("_is_deleted"))
        return union_all(dfs).withColumn("table_name", lit(table.name))

    status = (
        when(col("table_name").isin(list(failed)), "FAILED")
        .when(message_count() == 0, "SKIPPED")
        .otherwise("OK")
    )
    return (
        union_all(run_in_parallel(lake.spark, read_report_inputs, tables.ALL_TABLES))
        .groupBy("table_name")
        .agg(
            status.alias("status"),
            message_count().alias("messages"),
            *(message_count(col("outcome") == name).alias(name) for name in OUTCOMES),
            count("_is_deleted").alias("silver_rows"),
            count_if(~col("_is_deleted")).alias("live_rows"),
        )
    )


def cdc_decode_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decode all header messages (flat, enveloped or malformed) into a typed change log."""
    lake = Lakehouse(spark, input_dir, settings)
    table = tables.TRANSACTIONS
    return (
        lake.changes(table.topic)
        .withColumns(table.derive())
        .select(
            *POSITION_COLUMNS,
            "shape",
            "_cdc_op",
            "_cdc_ts_ms",
            "_is_deleted",
            *table.columns,
        )
        .distinct()
    )
