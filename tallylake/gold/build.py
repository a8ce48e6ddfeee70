"""Build, write, read and test the lakehouse's gold marts."""

import logging
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallylake.concurrency import run_in_parallel
from tallylake.gold.catalog import Mart
from tallylake.gold.marts import SOURCE_UPDATED_AT
from tallylake.lakehouse import Lakehouse
from tallylake.operators.expectations import validate
from tallylake.operators.frames import run_with_metric, union_all
from tallylake.plans.exclusive import table_write_lock
from tallylake.silver.load import prepare_silver
from tallylake.silver.read import all_rows, quarantine
from tallylake.silver.tables import SilverTable
from tallylake.sources.storage import checkpoint
from tallylake.sources.tables import read_rows, swap_table, truncate_swapped_table

log = logging.getLogger(__name__)

COMPUTED_AT = "_gold_computed_at"


class BuildResult(NamedTuple):
    """Result of a mart build: WRITTEN, SKIPPED (no rows) or FAILED (with the error)."""

    mart: str
    status: str
    row_count: int | None
    error: Exception | None = None


def compute_mart(lake: Lakehouse, mart: Mart) -> DataFrame:
    """Compute a mart from the current silver layer and add ``COMPUTED_AT``, without writing it."""
    read_source = quarantine if mart.from_quarantine else all_rows
    options = {"rules": lake.settings.rules} if mart.reads_ledger else {}
    mart_df = mart.compute(
        *(read_source(lake, table) for table in mart.sources), **options
    )
    return mart_df.withColumn(COMPUTED_AT, lit(lake.now))


def read_mart(lake: Lakehouse, mart: Mart) -> DataFrame:
    """Read a stored mart, or return an empty DataFrame with its schema if it was never written."""
    stored_df = read_rows(lake.spark, lake.path("gold", mart.name))
    return compute_mart(lake, mart).limit(0) if stored_df is None else stored_df


def build_mart(lake: Lakehouse, mart: Mart) -> tuple[DataFrame, int]:
    """Rebuild a mart, swap in the new version once complete, and return its rows and row count.

    An empty result truncates an existing table but does not create a new one.
    """
    path = lake.path("gold", mart.name)
    with table_write_lock(lake, path):
        mart_df, row_count = run_with_metric(compute_mart(lake, mart), checkpoint)
        if row_count:
            swap_table(mart_df, path)
        else:
            log.warning("%s has no rows", mart.name)
            truncate_swapped_table(mart_df, path)
    return mart_df.drop(COMPUTED_AT, SOURCE_UPDATED_AT), row_count


def build_marts(lake: Lakehouse, marts: Sequence[Mart]) -> list[BuildResult]:
    """Build marts in parallel. A failed build is reported and doesn't stop the others."""

    def try_build_mart(mart: Mart) -> BuildResult:
        try:
            _, row_count = build_mart(lake, mart)
        except Exception as error:
            log.exception("%s failed to build", mart.name)
            return BuildResult(mart.name, "FAILED", None, error)
        return BuildResult(mart.name, "WRITTEN" if row_count else "SKIPPED", row_count)

    results = run_in_parallel(
        lake.spark, try_build_mart, marts, lake.settings.parallel_tables
    )
    failed_count = Counter(result.status for result in results)["FAILED"]
    log.info("Gold: %d ok, %d failed", len(results) - failed_count, failed_count)
    return results


def raise_failures(results: Sequence[BuildResult]) -> None:
    """Raise an ``ExceptionGroup`` of the build errors if any mart failed."""
    if errors := {result.mart: result.error for result in results if result.error}:
        raise ExceptionGroup(
            f"Marts not built: {', '.join(errors)}", [*errors.values()]
        )


def prepare_sources(
    lake: Lakehouse, marts: Sequence[Mart], also: Sequence[SilverTable] = ()
) -> None:
    """For a one-off run, load the marts' source tables and any extra silver tables in ``also``."""
    prepare_silver(lake, [*(table for mart in marts for table in mart.sources), *also])


def prepare_gold(
    lake: Lakehouse, marts: Sequence[Mart], also: Sequence[SilverTable] = ()
) -> None:
    """For a one-off run, load the source tables with ``prepare_sources`` and build the marts."""
    prepare_sources(lake, marts, also)
    if lake.is_one_off:
        raise_failures(build_marts(lake, marts))


def run_column_tests(lake: Lakehouse, marts: Sequence[Mart]) -> DataFrame:
    """Run all declared tests in a single pass over each stored mart and return the results."""

    def validate_mart(mart: Mart) -> DataFrame:
        return validate(read_mart(lake, mart), mart.tests).withColumn(
            "mart", lit(mart.name)
        )

    return union_all(run_in_parallel(lake.spark, validate_mart, marts)).selectExpr(
        "mart",
        "column_name",
        "expectation AS test",
        "element_count AS row_count",
        "unexpected_count AS failing_rows",
        "success AS passed",
    )
