"""Detect drift between silver and the source caused by changes that failed validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import VERSION, newest_per_key
from tallylake.operators.frames import union_with_label
from tallylake.quality.summaries import get_rejected_changes
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.load import prepare_silver
from tallylake.silver.read import all_rows
from tallylake.silver.tables import VALIDATED_TABLES, SilverTable

_DRIFT_STATE_SQL = "CASE _is_deleted WHEN false THEN 'STALE' WHEN true THEN 'DELETED' ELSE 'MISSING' END"


def silver_drift(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the records whose latest change is quarantined, with their current state in silver.

    ``silver_state`` is STALE when silver has older values, which the marts continue to report,
    DELETED when it has an older tombstone, and MISSING when it has no row for the key.
    """
    lake = Lakehouse(spark, input_dir, settings)
    prepare_silver(lake, VALIDATED_TABLES)

    def find_drift(table: SilverTable) -> DataFrame:
        rejected = get_rejected_changes(lake, table)
        latest_rejected = newest_per_key(rejected, [table.key], ["error_type", VERSION])
        silver_rows = all_rows(lake, table.only(), VERSION).withColumnRenamed(
            VERSION, "accepted"
        )
        return (
            latest_rejected.join(silver_rows, table.key, "left")
            .filter(f"accepted IS NULL OR accepted < {VERSION}")
            .filter(isnotnull(table.key))
            .selectExpr(
                f"CAST({table.key} AS STRING) AS record_key",
                "error_type",
                f"{_DRIFT_STATE_SQL} AS silver_state",
            )
        )

    return union_with_label(
        "source_table", {table.source: find_drift(table) for table in VALIDATED_TABLES}
    )
