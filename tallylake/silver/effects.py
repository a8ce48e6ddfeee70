"""Record-level change detection for silver loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, md5, struct, to_json

from tallylake.concurrency import run_in_parallel
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_all
from tallylake.plans.exclusive import exclusive_use
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.load import load_or_raise
from tallylake.silver.read import all_rows
from tallylake.silver.tables import ALL_TABLES, SilverTable
from tallylake.sources.storage import checkpoint

_KEY_COLUMNS = ["table_name", "record_key"]
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_EFFECT_SQL = """
    CASE
      WHEN before IS NULL THEN 'INSERTED'
      WHEN _is_deleted > before._is_deleted THEN 'DELETED'
      WHEN _is_deleted < before._is_deleted THEN 'RESTORED'
      WHEN digest <> before.digest THEN 'UPDATED'
      ELSE 'UNCHANGED'
    END
"""


def silver_incremental_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally load all eight silver tables and report the effect on each record.

    ``effect`` is INSERTED, DELETED, RESTORED, UPDATED or UNCHANGED. Each row also includes the
    record's partition month and amount, both before and after the load.
    """
    lake = Lakehouse(spark, input_dir, settings).as_lasting()
    with exclusive_use(lake):
        before = checkpoint(
            _read_hashed_records(lake).select(
                *_KEY_COLUMNS, struct("*").alias("before")
            )
        )
        load_or_raise(lake, ALL_TABLES)
    return (
        _read_hashed_records(lake)
        .join(before, _KEY_COLUMNS, "left")
        .selectExpr(
            *_KEY_COLUMNS,
            f"{_EFFECT_SQL} AS effect",
            *("_cdc_ts_ms", "_is_deleted", "stored_month", "stored_amount"),
            "before.stored_month AS previous_month",
            "before.stored_amount AS previous_amount",
        )
    )


def _read_hashed_records(lake: Lakehouse) -> DataFrame:
    """Read all silver records, replacing most columns with a row hash."""

    def read_hashed_table(table: SilverTable) -> DataFrame:
        month, amount = table.month_and_amount()
        is_cdc = table.topic.is_change_stream
        return all_rows(lake, table).select(
            lit(table.name).alias("table_name"),
            col(table.key).cast("string").alias("record_key"),
            md5(to_json(struct("*"), _TIMESTAMP_OPTIONS)).alias("digest"),
            *(
                ["_cdc_ts_ms", "_is_deleted"]
                if is_cdc
                else [lit(False).alias("_is_deleted")]
            ),
            month.alias("stored_month"),
            amount.alias("stored_amount"),
        )

    return union_all(run_in_parallel(lake.spark, read_hashed_table, ALL_TABLES))
