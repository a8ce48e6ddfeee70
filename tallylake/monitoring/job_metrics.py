"""Job metrics table, recording the duration and output row count of each run."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallylake.concurrency import run_in_parallel
from tallylake.lakehouse import Lakehouse
from tallylake.monitoring.journal import EventLog
from tallylake.operators.frames import run_with_metric
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.jobs import load_and_read
from tallylake.silver.tables import (
    BUDGET_PLAN,
    GENERAL_LEDGER,
    TRANSACTIONS,
    SilverTable,
)

log = logging.getLogger(__name__)

JOB_METRICS = EventLog(
    "job_metrics",
    "job_name string, run_date date, row_count bigint, status string, duration_s double, "
    "rows_per_second double",
)


def _noop_writer(rows: DataFrame) -> DataFrame:
    rows.write.format("noop").mode("append").save()
    return rows


def track(
    lake: Lakehouse,
    job_name: str,
    job: Callable[[], DataFrame | None],
    writer: Callable[[DataFrame], DataFrame] = _noop_writer,
) -> DataFrame | None:
    """Run a job, record it as SUCCESS or FAILED, and return its result or propagate its error.

    Args:
        writer: Writes the job's output and returns the written DataFrame. The write triggers
            execution of a lazy job, so it is included in the duration. Rows are counted during
            the write.
    """
    start_time = time.perf_counter()
    status, row_count = "FAILED", None
    try:
        result = job()
        if isinstance(result, DataFrame):
            result, row_count = run_with_metric(result, writer)
        status = "SUCCESS"
        return result
    finally:
        duration_s = round(time.perf_counter() - start_time, 2)
        throughput = (
            row_count / duration_s if duration_s and row_count is not None else None
        )
        log.info(
            "%s: %s after %.2f s with %s rows", job_name, status, duration_s, row_count
        )
        JOB_METRICS.record(
            lake, job_name, lake.today, row_count, status, duration_s, throughput
        )


def job_run_metrics(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load headers, ledger lines and the budget as tracked jobs, and return the metrics table."""
    lake = Lakehouse(spark, input_dir, settings)

    def run_tracked_load(table: SilverTable) -> None:
        track(lake, table.name, lambda: load_and_read(lake, table))

    tables = (TRANSACTIONS, GENERAL_LEDGER, BUDGET_PLAN)
    run_in_parallel(spark, run_tracked_load, tables, lake.settings.parallel_tables)
    return JOB_METRICS.read(lake)
