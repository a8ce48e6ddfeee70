"""Compact the small files that repeated loads leave in silver and quarantine tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tallylake.catalog import TableEntry, list_stored_tables
from tallylake.concurrency import run_in_parallel
from tallylake.functions.money import total
from tallylake.functions.times import month_key, utc_date
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df, union_all
from tallylake.plans.exclusive import table_write_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.tables import ALL_TABLES
from tallylake.sources.folders import TARGET_FILE_BYTES, Folders

_TABLES_BY_NAME = {
    name: table
    for table in ALL_TABLES
    for name in (table.name, f"quarantine_{table.source}")
}
_REPORT_SCHEMA = (
    "table_name string, month string, row_count bigint, distinct_keys bigint, deleted_rows bigint, "
    "live_amount decimal(38,2), files_before bigint, files_after bigint"
)


def store_compaction(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    tables: Sequence[str] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact stored tables without changing their data, and return monthly control totals.

    Partitions that already have few enough files are skipped. The totals are computed by
    reading the Parquet files directly.

    Args:
        tables: Names of the silver and quarantine tables to compact. Defaults to all stored ones.
        target_file_bytes: The target size of compacted files.

    Raises:
        AlreadyRunningError: If a load is writing one of the tables.
    """
    lake = Lakehouse(spark, input_dir, settings)
    entries = (
        entry
        for entry in list_stored_tables(lake)
        if entry.layer in ("silver", "quarantine")
    )
    stored = {entry.name: entry for entry in entries}
    if unknown := set(tables or ()) - stored.keys() - _TABLES_BY_NAME.keys():
        raise LookupError(f"There is no table {min(unknown)}")
    selected = [stored[name] for name in tables or stored if name in stored]
    compact = partial(_compact, lake, target_file_bytes)
    reports = run_in_parallel(spark, compact, selected, lake.settings.parallel_tables)
    return union_all(
        [create_local_df(spark, [], _REPORT_SCHEMA), *filter(None, reports)]
    )


def _compact(lake: Lakehouse, target_bytes: int, entry: TableEntry) -> DataFrame | None:
    with table_write_lock(lake, entry.location):
        if not (partitions := Folders.of(lake.spark, entry.location)).columns:
            return None
        files_before = partitions.file_count()
        partitions.compact(target_bytes)
        files_after = partitions.file_count()
    stats = {
        "table_name": entry.name,
        "files_before": files_before,
        "files_after": files_after,
    }
    totals = _compute_control_totals(entry, lake.spark.read.parquet(entry.location))
    return totals.withColumns({name: lit(value) for name, value in stats.items()})


def _compute_control_totals(entry: TableEntry, df: DataFrame) -> DataFrame:
    table = _TABLES_BY_NAME.get(entry.name)
    month = lit(None).cast("string")
    aggregates = [count("*").alias("row_count")]
    if table:
        aggregates.append(count_distinct(table.key).alias("distinct_keys"))
    if "_quarantined_at" in df.columns:
        month = month_key(utc_date("_quarantined_at"))
    elif table:
        month, amount = table.month_and_amount()
        aggregates.append(count_if("_is_deleted").alias("deleted_rows"))
        aggregates.append(total(amount, ~col("_is_deleted")).alias("live_amount"))
    return df.groupBy(month.alias("month")).agg(*aggregates)
