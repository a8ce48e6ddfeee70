"""Read silver and quarantine tables.

A persistent store is read as is, with missing tables treated as empty. A one-off run that hasn't
loaded a table derives the same rows directly from bronze, in a single query plan with no writes.
"""

from pyspark.sql import DataFrame

from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df
from tallylake.operators.offsets import merge_offset_bitmaps
from tallylake.silver import transform
from tallylake.silver.load import quarantine_table, receipts_table, silver_table
from tallylake.silver.tables import SilverTable
from tallylake.sources.inputs import MESSAGE_KEY

_RECEIPTS_SCHEMA = (
    "outcome string, kafka_partition int, offset_word bigint, offset_bits bigint"
)


def all_rows(lake: Lakehouse, table: SilverTable, *stamps: str) -> DataFrame:
    """Read a silver table, including soft-deleted rows, with invoices aged as of today.

    Args:
        table: The table, or a projection of it from ``SilverTable.only``.
        stamps: Extra metadata columns, such as ``_ingested_at`` (the row's last ingestion time).
    """
    from_bronze = _should_read_from_bronze(lake, table)
    if from_bronze or (df := silver_table(lake, table).read()) is None:
        df = transform.silver_rows(
            _get_fallback_messages(lake, table, from_bronze), table, lake.now
        )
    else:
        df = df.withColumns(table.rederive(lake.today, lake.settings.rules))
    soft_delete_columns = ["_is_deleted"] if table.topic.is_change_stream else []
    return df.select(table.key, *table.values, *soft_delete_columns, *stamps)


def live_rows(lake: Lakehouse, table: SilverTable, *columns: str) -> DataFrame:
    """Read the given business columns (all by default), excluding soft-deleted rows."""
    df = all_rows(lake, table.only(*columns) if columns else table)
    if table.topic.is_change_stream:
        df = df.filter("NOT _is_deleted")
    return df.select(*(columns or table.columns))


def quarantine(lake: Lakehouse, table: SilverTable) -> DataFrame:
    """Read a quarantine table, with one row per rejected message."""
    from_bronze = _should_read_from_bronze(lake, table)
    if from_bronze or (df := quarantine_table(lake, table).read()) is None:
        df = transform.quarantine_rows(
            _get_fallback_messages(lake, table, from_bronze), table
        )
        df = df.dropDuplicates(list(MESSAGE_KEY))
    return df


def receipts(lake: Lakehouse, table: SilverTable) -> DataFrame:
    """Return offset bitmaps of all messages loaded so far, grouped by ``outcome``."""
    df = receipts_table(lake, table).read()
    df = create_local_df(lake.spark, [], _RECEIPTS_SCHEMA) if df is None else df
    return merge_offset_bitmaps(df, ["outcome"])


def _should_read_from_bronze(lake: Lakehouse, table: SilverTable) -> bool:
    return lake.is_one_off and not silver_table(lake, table).exists()


def _get_fallback_messages(
    lake: Lakehouse, table: SilverTable, from_bronze: bool
) -> DataFrame:
    """Return validated messages for a table with no stored rows: all of bronze, or none."""
    messages = (
        lake.messages(table.topic)
        if from_bronze
        else lake.empty_input(table.topic.table)
    )
    return transform.validate_lake_messages(lake, messages, table)
