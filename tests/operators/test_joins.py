import pytest
from pyspark.sql.functions import col

from tallylake.operators.frames import (
    union_with_label,
    create_local_df,
    run_with_metric,
    deduplicate_by_key,
)
from tallylake.operators.joins import broadcast_if_small, lookup
from tallylake.sources.storage import checkpoint
from tests.comparison import get_physical_plan, values


@pytest.fixture
def lines(spark):
    return create_local_df(
        spark, [(1, "a"), (2, "A"), (3, None)], "id int, code string"
    )


@pytest.fixture
def names(spark):
    return create_local_df(
        spark, [("a", "known"), (None, "blank")], "code string, name string"
    )


def test_null_keys_match_only_in_null_safe_join(lines, names):
    joined_df = lookup(lines, names, "code")
    assert values(joined_df, "id", "name") == [(1, "known"), (2, None), (3, None)]
    assert values(lookup(lines, names, "code", "left_anti", match_nulls=True)) == [
        (2, "A")
    ]


def test_rejects_mismatched_join_key_types(spark, lines):
    with pytest.raises(TypeError, match="id"):
        lookup(lines, spark.range(1), "id")


def test_skew_join_optimization_applies_with_aggregated_dimension(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 = 0, id, 1) AS key"
    )
    dimension_df = spark.range(100).groupBy(col("id").alias("key")).count()

    joined_df = lookup(skewed_df, dimension_df, "key")
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcasts_only_when_measured_size_is_within_limit(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    fact_df = spark.range(10_000)
    keys_df = spark.range(100)

    assert "Broadcast" in get_physical_plan(
        lookup(fact_df, broadcast_if_small(keys_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(fact_df, broadcast_if_small(keys_df, 1000), "id")
    )


def test_union_resolves_by_name_and_fills_missing_columns(lines, names):
    union_df = union_with_label(
        "origin", {"lines": lines.limit(1), "names": names.limit(1)}
    )
    assert values(union_df) == [("lines", 1, "a", None), ("names", None, "a", "known")]


def test_deduplicate_by_key_preserves_columns_and_null_key(lines):
    assert values(deduplicate_by_key(lines.union(lines), ["code"])) == values(lines)


@pytest.mark.parametrize(
    ("condition", "count"), [("id > 1", 2), ("id > 9", 0), ("false", 0)]
)
def test_run_with_metric_reports_row_count(lines, condition, count):
    checkpointed_df, row_count = run_with_metric(
        lines.distinct().filter(condition), checkpoint
    )
    assert row_count == checkpointed_df.count() == count
