from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import udf

from tallylake.gold.catalog import AR_AGING
from tallylake.monitoring import journal
from tallylake.monitoring.audit import AUDIT_LOG, audited_read, record_access
from tallylake.monitoring.ingestion import LAG_QUANTILES, approx_ingest_lag
from tallylake.monitoring.inventory import layer_kpis
from tallylake.monitoring.job_metrics import JOB_METRICS, job_run_metrics, track
from tallylake.reports.statements import approx_revenue_reach
from tallylake.sources.storage import scratch_table
from tallylake.sources.topics import HEADERS, LINES, RECEIVABLES
from tests.books import deletion, header, line, to_epoch_micros
from tests.comparison import expected_rows, collect_rows, values
from tests.faults import crashing


def test_layer_kpis_for_populated_and_empty_stores(refreshed, books):
    assert values(refreshed.run(layer_kpis)) == [(19, 18, 1, 13, 7, 1800 / 19)]
    assert values(books.run(layer_kpis)) == [(0, 0, 0, 0, 0, 100.0)]


def test_tracked_loads_report_row_count_and_throughput(books):
    books.send(HEADERS, header(), deletion(1, txn_id="T2"))
    runs_by_job = {
        run["job_name"]: run for run in collect_rows(books.run_once(job_run_metrics))
    }

    assert {
        name: (run["row_count"], run["status"]) for name, run in runs_by_job.items()
    } == {
        "silver_transactions": (2, "SUCCESS"),
        "silver_general_ledger": (0, "SUCCESS"),
        "silver_budget_plan": (0, "SUCCESS"),
    }
    transactions_run = runs_by_job["silver_transactions"]
    assert transactions_run["rows_per_second"] == 2 / transactions_run["duration_s"]


def test_tracked_job_is_evaluated_once(spark, books):
    udf_calls = spark.sparkContext.accumulator(0)
    df = spark.range(3, numPartitions=1).select(udf(lambda _: udf_calls.add(1))("id"))
    track(books.lake(), "numbers", lambda: df, scratch_table).collect()

    assert udf_calls.value == 3
    assert values(JOB_METRICS.read(books.lake()), "row_count") == [(3,)]


def test_job_failure_is_recorded_and_reraised(books):
    with pytest.raises(ZeroDivisionError):
        track(books.lake(), "division", lambda: 1 / 0)
    assert values(JOB_METRICS.read(books.lake()), "job_name", "status") == [
        ("division", "FAILED")
    ]


def test_audit_log_rejects_unknown_actions(books):
    record_access(books.lake(), "clerk", "DELETE", "drafts", 3)
    with pytest.raises(ValueError, match="READ, WRITE, DELETE"):
        record_access(books.lake(), "clerk", "PEEK", "drafts", 3)
    assert values(AUDIT_LOG.read(books.lake()), "action") == [("DELETE",)]


def test_log_write_failure_is_reported_and_non_fatal(spark, refreshed, caplog):
    with crashing(journal, "append"):
        assert track(refreshed.lake(), "numbers", lambda: spark.range(3)).count() == 3
        assert (
            audited_read(
                refreshed.lake(), "clerk", AR_AGING, "customer_id = 'K1'"
            ).count()
            == 1
        )
    assert caplog.text.count("could not be added") == 2


def test_lag_percentiles_are_within_rank_error_tolerance(spark, sample):
    exact_rows = expected_rows("sorted_ingest_lags", sample)
    lags_by_group = {
        (row["table_name"], row["ingest_month"]): row["lags"] for row in exact_rows
    }
    for row in collect_rows(approx_ingest_lag(spark, sample)):
        lags = lags_by_group.pop((row["table_name"], row["ingest_month"]))
        assert (row["row_count"], row["max_ms"]) == (len(lags), lags[-1])
        for column, quantile in LAG_QUANTILES.items():
            ranks = range(
                bisect_left(lags, row[column]) + 1, bisect_right(lags, row[column]) + 1
            )
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.002 * len(lags) + 1
            )
    assert not lags_by_group


def test_ingest_lag_includes_negative_lags_and_duplicates(books):
    ingested_at_ms = to_epoch_micros("2025-06-01T08:00") // 1000
    rows = books.send(
        HEADERS,
        header(at=ingested_at_ms + 5),
        header(at=ingested_at_ms - 70),
        header(at=None),
        "{",
    )
    books.add(HEADERS.table, rows[:1])

    assert values(books.run(approx_ingest_lag)) == [
        (HEADERS.table, "2025-06", 3, -5, 70, 70, 70)
    ]


def test_reach_totals_count_distinct_customers_including_empty_string(books):
    books.send(HEADERS, header(), header(txn_id="undated", posting_date=None))
    books.send(
        LINES,
        line(gl_id=1, customer_id="K1"),
        line(gl_id=2, customer_id=""),
        line(gl_id=3, customer_id=None),
        line(gl_id=4, customer_id="K1", account_id="511"),
        line(gl_id=5, customer_id="K2", txn_id="undated"),
    )
    totals_df = books.run_once(approx_revenue_reach).filter("posting_month = 'ALL'")
    assert values(totals_df.drop("posting_month")) == [
        ("511", 1, 1, 1),
        ("5111", 3, 2, 1),
        ("ALL", 4, 2, 1),
    ]


def test_reach_estimates_are_within_tolerance_of_exact_counts(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    exact_rows = expected_rows("exact_revenue_reach", input_dir)
    expected_by_group = {
        (row["product_line"], row["posting_month"]): row for row in exact_rows
    }
    for row in collect_rows(approx_revenue_reach(spark, input_dir)):
        expected = expected_by_group.pop((row["product_line"], row["posting_month"]))
        assert row["num_line_items"] == expected["num_line_items"]
        assert row["approx_customers"] == pytest.approx(
            expected["customers"], rel=0.05, abs=2
        )
        assert row["approx_documents"] == pytest.approx(
            expected["documents"], rel=0.05, abs=2
        )
    assert not expected_by_group
