"""Preview a table by name, list the records loaded today, or export a table to CSV."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallylake.catalog import get_table_readers
from tallylake.functions.times import within_utc_days
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_with_label
from tallylake.plans.exclusive import table_write_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.read import all_rows
from tallylake.silver.tables import VALIDATED_KEY_ONLY_TABLES
from tallylake.sources.csv_files import read_export, write_export

log = logging.getLogger(__name__)

# Default output columns per table. Tables not listed here default to all columns.
_PREVIEW_COLUMNS = {
    "silver_transactions": (
        "txn_id",
        "total_debit",
        "currency",
        "status",
        "_is_deleted",
    )
}
_EXPORT_VERIFICATION_COLUMNS = {
    "silver_customers": (
        "customer_id",
        "customer_name",
        "tax_code",
        "phone",
        "email",
        "address",
        "province",
        "credit_limit",
        "is_active",
        "created_at",
        "_is_deleted",
    )
}


def _read_table_by_name(lake: Lakehouse, name: str) -> DataFrame | None:
    reader = get_table_readers(lake).get(name)
    return reader() if reader else None


def table_preview(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    table: str = "silver_transactions",
    columns: Sequence[str] | None = None,
    row_count: int = 20,
) -> DataFrame:
    """Return a table's first rows sorted by the selected columns, or no rows if it is missing."""
    df = _read_table_by_name(Lakehouse(spark, input_dir, settings), table)
    if df is None:
        log.warning("There is no table %s yet", table)
        return spark.range(0).select(
            *(lit("").alias(column) for column in columns or ())
        )
    output_cols = columns or _PREVIEW_COLUMNS.get(table, df.columns)
    return df.select(*output_cols).orderBy(*output_cols).limit(row_count)


def rows_loaded_today(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the silver records with an accepted message ingested today."""
    lake = Lakehouse(spark, input_dir, settings)
    loaded_by_table = {
        table.name: all_rows(lake, table, "_ingested_at")
        .filter(within_utc_days("_ingested_at", lake.today, lake.today))
        .select(
            col(table.key).cast("string").alias("record_key"),
            col("_ingested_at").alias("loaded_at"),
            "_is_deleted",
        )
        for table in VALIDATED_KEY_ONLY_TABLES
    }
    return union_with_label("table_name", loaded_by_table)


def silver_csv_export(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    table: str = "silver_customers",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Export a full table as CSV to ``exports/<table>`` in the store, and read it back.

    Args:
        table: Any silver, quarantine or gold table.
        columns: Columns to return; the export always includes all columns. Defaults to the
            contact and credit columns for customers, and to all columns for any other table.
    """
    lake = Lakehouse(spark, input_dir, settings)
    df = _read_table_by_name(lake, table)
    if df is None:
        raise LookupError(f"There is no table {table}")
    export_dir = lake.path("exports", table)
    with table_write_lock(lake, export_dir):
        write_export(df, export_dir)
    output_cols = columns or _EXPORT_VERIFICATION_COLUMNS.get(table, df.columns)
    return read_export(spark, export_dir, df.schema).select(*output_cols)
