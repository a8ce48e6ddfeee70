"""The scheduled bronze-to-gold refresh pipeline."""

import logging
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallylake.gold.build import build_marts, run_column_tests, raise_failures
from tallylake.gold.catalog import SCHEDULED_MARTS
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df
from tallylake.plans.exclusive import exclusive_use
from tallylake.quality.gates import error_rates, validate_headers
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.jobs import build_load_report
from tallylake.silver.load import load_or_raise
from tallylake.silver.tables import ALL_TABLES

log = logging.getLogger(__name__)

MAX_RETRIES = 2


class StageResult(NamedTuple):
    """Whether a stage passed, with its counts of checked and failed items."""

    passed: bool
    checked: int | None
    failed: int | None


def _run_silver_stage(lake: Lakehouse) -> StageResult:
    load_or_raise(lake, ALL_TABLES)
    totals = build_load_report(lake).selectExpr(
        "sum(messages)", "sum(unreadable + rejected)"
    )
    return StageResult(True, *totals.first())


def _run_health_gate(lake: Lakehouse, max_error_pct: float) -> StageResult:
    total = error_rates(lake, max_error_pct).filter("table_name = 'TOTAL'").first()
    return StageResult(
        total.passed, total.silver_rows + total.quarantine_rows, total.quarantine_rows
    )


def _run_gold_stage(lake: Lakehouse) -> StageResult:
    results = build_marts(lake, SCHEDULED_MARTS)
    raise_failures(results)
    return StageResult(True, sum(result.row_count for result in results), 0)


def _summarize_checks(results: DataFrame, passed_col: str) -> StageResult:
    checked, failed = results.agg(count("*"), count_if(~col(passed_col))).first()
    return StageResult(failed == 0, checked, failed)


def _run_with_retries(
    name: str, stage: Callable[[], StageResult], wait_seconds: float
) -> StageResult:
    """Run a stage, retrying only on exceptions.

    Returns a failed result with no counts if all retries are exhausted.
    """
    for attempt in range(1 + MAX_RETRIES):
        time.sleep(wait_seconds if attempt else 0)
        try:
            return stage()
        except Exception:
            log.exception(
                "Stage %s crashed in attempt %d of %d",
                name,
                attempt + 1,
                1 + MAX_RETRIES,
            )
    return StageResult(False, None, None)


def lakehouse_refresh(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    max_error_pct: float | None = None,
    retry_wait_seconds: float = 5.0,
) -> DataFrame:
    """Load and validate silver, then rebuild and test gold, stopping at the first failed stage.

    Args:
        max_error_pct: The health gate's threshold. Defaults to the value in the settings
            (5 percent unless overridden).
        retry_wait_seconds: The delay before retrying a stage that raised an exception.

    Raises:
        AlreadyRunningError: If another refresh is running on the same store.
    """
    lake = Lakehouse(spark, input_dir, settings)
    if max_error_pct is None:
        max_error_pct = lake.settings.refresh_max_error_pct
    stages = {
        "silver": lambda: _run_silver_stage(lake),
        "health_gate": lambda: _run_health_gate(lake, max_error_pct),
        "expectations": lambda: _summarize_checks(validate_headers(lake), "success"),
        "gold": lambda: _run_gold_stage(lake),
        "gold_tests": lambda: _summarize_checks(
            run_column_tests(lake, SCHEDULED_MARTS), "passed"
        ),
    }
    report, passed = [], True
    with exclusive_use(lake):
        for stage_no, (name, stage) in enumerate(stages.items(), start=1):
            if passed:
                passed, checked, failed = _run_with_retries(
                    name, stage, retry_wait_seconds
                )
                report.append(
                    (stage_no, name, "OK" if passed else "FAILED", checked, failed)
                )
            else:
                report.append((stage_no, name, "SKIPPED", None, None))
    schema = "stage_no int, stage string, status string, checked bigint, failed bigint"
    return create_local_df(spark, report, schema)
