"""Tests for the scheduled refresh: quality gates, retries and locking."""

import os
import time
from itertools import chain, count, repeat
from unittest import mock

import pytest
from py4j.protocol import Py4JError
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tallylake.jobs import all_jobs
from tallylake.plans import refresh
from tallylake.plans.exclusive import (
    AlreadyRunningError,
    LeaseLostError,
    exclusive_use,
    table_write_lock,
)
from tallylake.plans.refresh import lakehouse_refresh
from tallylake.quality.gates import dq_health_gate, transactions_expectation_suite
from tallylake.silver.jobs import silver_transactions
from tallylake.silver.load import silver_table
from tallylake.silver.tables import TRANSACTIONS
from tallylake.sources import storage
from tallylake.sources.inputs import SOURCE_SCHEMAS
from tallylake.sources.topics import HEADERS
from tests.books import header
from tests.comparison import values
from tests.faults import crashing


def get_stage_statuses(report_df) -> list[str]:
    return [status for _, status in values(report_df, "stage_no", "status")]


def test_failed_health_gate_skips_gold_and_later_run_can_pass(books):
    books.send(HEADERS, header(), header(status=None))
    assert values(books.run(lakehouse_refresh, max_error_pct=25)) == [
        (1, "silver", "OK", 2, 1),
        (2, "health_gate", "FAILED", 2, 1),
        (3, "expectations", "SKIPPED", None, None),
        (4, "gold", "SKIPPED", None, None),
        (5, "gold_tests", "SKIPPED", None, None),
    ]
    assert not (books.store_dir / "gold").exists()

    books.send(HEADERS, header(txn_id="T2"), header(txn_id="T3"))
    assert (
        get_stage_statuses(books.run(lakehouse_refresh, max_error_pct=25)) == ["OK"] * 5
    )


def test_failed_expectation_is_logged_and_skips_gold(spark, books):
    books.send(HEADERS, header())
    books.run(silver_transactions)
    table = silver_table(books.lake(), TRANSACTIONS)
    table.upsert(table.read().withColumn("status", lit("LOST")), "edited-by-hand")

    assert get_stage_statuses(books.run(lakehouse_refresh)) == [
        "OK",
        "OK",
        "FAILED",
        "SKIPPED",
        "SKIPPED",
    ]
    assert not (books.store_dir / "gold").exists()
    validations_df = spark.read.parquet(books.lake().path("logs", "validations"))
    assert values(validations_df.filter("NOT success"), "column_name") == [("status",)]


@pytest.mark.parametrize(("crashes", "status"), [(2, "OK"), (3, "FAILED")])
def test_crashed_stage_is_retried_twice(books, crashes, status):
    attempts = count(1)
    with (
        crashing(refresh, "load_or_raise", lambda *_: next(attempts) <= crashes),
        crashing(refresh, "error_rates"),
    ):
        report_df = books.run(lakehouse_refresh, retry_wait_seconds=0)
    assert get_stage_statuses(report_df)[0] == status


def test_store_lock_rejects_concurrent_runs(books):
    with exclusive_use(books.lake()), pytest.raises(AlreadyRunningError):
        books.run(lakehouse_refresh)
    with exclusive_use(books.lake()):
        pass


def test_stream_lock_rejects_concurrent_runs(books):
    books.send(HEADERS, header())
    with exclusive_use(books.lake(), TRANSACTIONS.name), pytest.raises(
        AlreadyRunningError
    ):
        books.run(silver_transactions)


def test_active_lease_is_renewed_and_stale_lease_expires(books):
    stale_lock_file = books.store_dir / "locks/store/claim-of-a-killed-run"
    stale_lock_file.parent.mkdir(parents=True)
    stale_lock_file.touch()
    os.utime(stale_lock_file, (0, 0))

    with exclusive_use(books.lake(), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunningError), exclusive_use(
            books.lake(), lease_seconds=2
        ):
            pass


def test_run_tolerates_one_lease_renewal_failure_but_aborts_on_repeated_failures(
    spark, books
):
    def mock_renewal_failures(num_failures: int):
        errors = [Py4JError("The storage is away")] * num_failures
        return mock.patch.object(
            storage, "touch", side_effect=chain(errors, repeat(None))
        )

    with exclusive_use(books.lake(), lease_seconds=4), mock_renewal_failures(1):
        time.sleep(1.2)

    long_running_df = spark.range(10**15, numPartitions=1).agg(F.max(xxhash64("id")))
    with pytest.raises(LeaseLostError), exclusive_use(
        books.lake(), lease_seconds=1
    ), mock_renewal_failures(99):
        long_running_df.collect()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("receivables_insert_if_absent", "derived/receivables_register"),
        ("fx_rate_publish", "quarantine/fx_polls"),
        ("budget_sheet_publish", "state/budget_sheet_fingerprints"),
        ("invoice_csv_publish", "quarantine/invoice_csv_lines"),
    ],
)
def test_writer_raises_when_table_is_locked(books, job, table):
    for source_name in SOURCE_SCHEMAS:
        books.add(source_name, [])
    path = f"{books.store_dir}/{table}"
    with table_write_lock(books.lake(), path), pytest.raises(AlreadyRunningError):
        books.run(all_jobs()[job])


def test_quality_gates_skip_tables_that_were_never_loaded(books):
    books.send(HEADERS, header(status=None))

    assert values(books.run(dq_health_gate).filter("passed")) == [
        ("TOTAL", 0, 0, 0.0, True)
    ]
    assert set(values(books.run(transactions_expectation_suite), "dataset")) == {
        ("source",)
    }
