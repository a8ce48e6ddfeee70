"""Entry points that load a table and list its quarantined messages."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_all
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver import tables
from tallylake.silver.load import load_or_raise
from tallylake.silver.read import quarantine
from tallylake.silver.tables import SilverTable
from tallylake.sources.inputs import POSITION_COLUMNS

_ERROR_COLUMNS = (
    "_error_type",
    "_error_column",
    "all_errors",
    "raw_payload",
    "_quarantined_at",
)


def _read_rejected_rows(lake: Lakehouse, table: SilverTable) -> DataFrame:
    load_or_raise(lake, [table])
    return quarantine(lake, table).select(
        *POSITION_COLUMNS, "_source_table", table.key, *_ERROR_COLUMNS
    )


def quarantine_transactions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load new header messages and return all rejected messages with their errors."""
    return _read_rejected_rows(
        Lakehouse(spark, input_dir, settings), tables.TRANSACTIONS
    )


def quarantine_general_ledger(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load new ledger line messages and return all rejected messages with their errors."""
    return _read_rejected_rows(
        Lakehouse(spark, input_dir, settings), tables.GENERAL_LEDGER
    )


def quarantine_open_items(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load new receivable and payable messages and return all rejected ones with their errors."""
    lake = Lakehouse(spark, input_dir, settings)
    invoice_tables = (tables.RECEIVABLES, tables.PAYABLES)
    load_or_raise(lake, invoice_tables)
    return union_all(
        quarantine(lake, table).selectExpr(
            "_source_table",
            *POSITION_COLUMNS,
            f"{table.key} AS item_id",
            *_ERROR_COLUMNS,
        )
        for table in invoice_tables
    )
