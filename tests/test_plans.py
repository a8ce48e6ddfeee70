"""Tests for physical plan properties that determine how jobs scale to large inputs."""

import re

import pytest

from tallylake.gold.build import compute_mart
from tallylake.gold.catalog import ALL_MARTS, REVENUE_BY_PRODUCT
from tallylake.jobs import all_jobs
from tallylake.silver.read import all_rows
from tallylake.silver.tables import TRANSACTIONS
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    "name",
    ["double_entry_check", "vat_summary", "dq_error_breakdown", "cash_due_forecast"],
)
def test_each_scan_parses_json_once_and_aggregates_before_shuffle(spark, sample, name):
    plan = get_physical_plan(all_jobs()[name](spark, sample))
    scan_count = len(re.findall(r"ReadSchema: struct<raw_payload", plan))

    assert 0 < scan_count == plan.count("from_json(")
    assert len(re.findall(r"Functions.*partial_", plan)) >= scan_count


@pytest.mark.parametrize(
    "name", ["silver_vendors", "credit_limit_exposure", "lineage_upstream"]
)
def test_jobs_leave_no_persisted_rdds(spark, sample, name):
    def get_persisted_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    rdd_ids_before = get_persisted_rdd_ids()
    result_df = all_jobs()[name](spark, sample)

    assert get_persisted_rdd_ids() <= rdd_ids_before
    assert not result_df.isEmpty()


def test_topic_filter_is_pushed_down(spark, sample):
    plan = get_physical_plan(all_jobs()["fx_corridor_clamp"](spark, sample))
    assert re.search(r"PushedFilters:.*EqualTo\(topic,erp.fx_rates\)", plan)


def test_marts_use_predicate_pushdown_and_column_pruning(refreshed):
    plan = get_physical_plan(compute_mart(refreshed.lake(), REVENUE_BY_PRODUCT))

    assert re.search(r"PushedFilters:.*StringStartsWith\(account_id,511\)", plan)
    assert re.search(r"PushedFilters:.*EqualTo\(status,POSTED\)", plan)
    assert "item_text" not in plan


def test_month_filter_prunes_silver_partitions(refreshed):
    march_df = all_rows(refreshed.lake(), TRANSACTIONS).filter(
        "posting_month = '2025-03'"
    )
    assert re.search(r"PartitionFilters:.*2025-03", get_physical_plan(march_df))


@pytest.mark.parametrize("mart", ALL_MARTS, ids=lambda mart: mart.name)
def test_marts_avoid_forced_broadcasts_and_python_udfs(refreshed, set_option, mart):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(compute_mart(refreshed.lake(), mart))
    assert not re.search("Broadcast|Cartesian|EvalPython|SinglePartition", plan)
