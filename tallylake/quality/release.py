"""Revalidate quarantined messages and release the valid ones to silver."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.concurrency import run_in_parallel
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import run_with_metric, union_all
from tallylake.plans.exclusive import exclusive_use
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.load import load_or_raise, update_silver
from tallylake.silver.read import quarantine
from tallylake.silver.tables import VALIDATED_TABLES, COST_CENTER_REQUIRED, SilverTable
from tallylake.silver.transform import chart, validate_messages
from tallylake.sources.inputs import MESSAGE_KEY, POSITION_COLUMNS
from tallylake.sources.storage import checkpoint, unique_name


def revalidate_quarantined(
    lake: Lakehouse, table: SilverTable, quarantined: DataFrame
) -> DataFrame:
    """Revalidate quarantined rows from their raw payloads and return those that now pass."""
    columns = [
        *POSITION_COLUMNS,
        "raw_payload",
        "_quarantined_at AS ingested_at",
        "_error_type",
    ]
    accounts = None
    if COST_CENTER_REQUIRED in table.rules:
        relaxed_rule = COST_CENTER_REQUIRED.only_where(
            "allows_cost_center IS NOT FALSE"
        )
        rules = [
            relaxed_rule if rule == COST_CENTER_REQUIRED else rule
            for rule in table.rules
        ]
        table, accounts = replace(table, rules=tuple(rules)), chart(lake)
    validated = validate_messages(
        quarantined.selectExpr(*columns),
        table,
        lake.today,
        lake.settings.rules,
        accounts,
    )
    return validated.filter("dq_is_clean")


def _release_table(lake: Lakehouse, table: SilverTable) -> DataFrame:
    """Release a table's valid messages. The silver upsert is idempotent, so it precedes the log."""
    quarantined = quarantine(lake, table)
    release_log = lake.monthly_log("logs", f"released_{table.source}")
    if (already_released := release_log.read()) is not None:
        quarantined = quarantined.join(already_released, list(MESSAGE_KEY), "left_anti")
    accepted, count = run_with_metric(
        revalidate_quarantined(lake, table, quarantined).drop("raw_payload"), checkpoint
    )
    released = accepted.selectExpr(
        f"'{table.source}' AS source_table",
        *POSITION_COLUMNS,
        f"CAST({table.key} AS STRING) AS record_key",
        "_error_type AS former_error",
    )
    if count:
        update_silver(lake, table, accepted, unique_name("release"))
        release_log.append(released)
    return released


def quarantine_release(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run an incremental load, then release quarantined messages that now pass validation.

    This covers future-dated postings whose date has been reached and messages rejected by a rule
    that has since changed. It also covers ledger lines without a cost center on accounts that don't
    allow one, such as bank and tax accounts. The trial balance can't balance without those lines.

    Rows are not deleted from quarantine. Each message is released to silver and returned only once.
    """
    lake = Lakehouse(spark, input_dir, settings)
    with exclusive_use(lake):
        load_or_raise(lake, VALIDATED_TABLES)
        release = partial(_release_table, lake)
        parallelism = lake.settings.parallel_tables
        return union_all(run_in_parallel(spark, release, VALIDATED_TABLES, parallelism))
