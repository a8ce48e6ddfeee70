"""Audit log of table reads, writes and deletes, with the user and row count of each."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.concurrency import run_in_parallel
from tallylake.gold.build import prepare_gold, read_mart
from tallylake.gold.catalog import AR_AGING, CASH_FLOW_SUMMARY, REVENUE_BY_PRODUCT, Mart
from tallylake.lakehouse import Lakehouse
from tallylake.monitoring.journal import EventLog
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.storage import checkpoint

ACTIONS = ("READ", "WRITE", "DELETE")
REPORTED_MARTS = (REVENUE_BY_PRODUCT, AR_AGING, CASH_FLOW_SUMMARY)

AUDIT_LOG = EventLog(
    "audit_log",
    "user_id string, action string, table_name string, row_count bigint, event_time timestamp, "
    "environment string, query_hash string",
)


def record_access(
    lake: Lakehouse,
    user_id: str,
    action: str,
    table_name: str,
    row_count: int,
    query: str = "",
    environment: str = "production",
) -> None:
    """Append an audit event. Only a hash of the query is stored, since it may contain PII."""
    if action not in ACTIONS:
        raise ValueError(
            f"The action must be one of {', '.join(ACTIONS)}, not {action}"
        )
    query_hash = hashlib.sha256(f"{action} {table_name} {query}".encode()).hexdigest()
    AUDIT_LOG.record(
        lake, user_id, action, table_name, row_count, lake.now, environment, query_hash
    )


def audited_read(
    lake: Lakehouse, user_id: str, mart: Mart, condition: str = "true"
) -> DataFrame:
    """Return the mart rows matching a SQL condition and record the read in the audit log.

    The result is a snapshot, so the logged row count stays accurate even if the mart is rebuilt.
    """
    snapshot_df = checkpoint(read_mart(lake, mart).filter(condition))
    record_access(lake, user_id, "READ", mart.name, snapshot_df.count(), condition)
    return snapshot_df


def audited_mart_reads(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    user_id: str = "report_service",
) -> DataFrame:
    """Read the revenue, receivables and cash flow marts for a user, and return the audit log."""
    lake = Lakehouse(spark, input_dir, settings)
    prepare_gold(lake, REPORTED_MARTS)
    run_in_parallel(spark, partial(audited_read, lake, user_id), REPORTED_MARTS)
    return AUDIT_LOG.read(lake)
