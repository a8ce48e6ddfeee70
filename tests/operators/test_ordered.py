"""Tests for the ordered-group operators, compared against plain Python implementations."""

import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallylake.operators.frames import create_local_df
from tallylake.operators.medians import lower_medians
from tallylake.operators.offsets import (
    merge_offset_bitmaps,
    message_count,
    find_offset_gaps,
    build_offset_bitmaps,
)
from tallylake.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    as_of_join,
    with_running_columns,
    row_number_in_group,
)
from tests.comparison import values


@pytest.fixture(params=["one range", "many ranges"])
def ranges(request, set_option):
    set_option(
        "spark.sql.adaptive.coalescePartitions.enabled", request.param == "one range"
    )


def generate_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot", "hot", "hot", None, "", f"rare {rng.randrange(200)}"])


def test_running_columns_match_python_reference(spark, ranges):
    rng = random.Random(1)
    rows = [
        (
            generate_skewed_key(rng),
            position,
            rng.randint(-9, 9),
            rng.choice([position] + [None] * 400),
        )
        for position in range(3000)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = []
    for group_rows in groups.values():
        marks = [mark for *_, mark in group_rows if mark is not None]
        balance = 0
        for row_number, (_, position, amount, _) in enumerate(group_rows, start=1):
            balance += amount
            previous_mark = max(
                (mark for mark in marks if mark < position), default=None
            )
            next_mark = min((mark for mark in marks if mark > position), default=None)
            expected.append((position, row_number, balance, previous_mark, next_mark))

    rng.shuffle(rows)
    result_df = with_running_columns(
        create_local_df(spark, rows, "account string, place int, amount int, mark int"),
        by=["account"],
        order=["place"],
        number=row_number_in_group(),
        balance=RunningSum(col("amount")),
        before=PreviousValue(col("mark")),
        after=NextValue(col("mark")),
    )
    assert values(result_df, "place", "number", "balance", "before", "after") == sorted(
        expected
    )


def test_single_large_group_is_split_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(8000).withColumn("account", lit("hot"))
    numbered_df = with_running_columns(
        df, ["account"], ["id"], number=row_number_in_group()
    )

    counts_df = (
        numbered_df.filter("number = id + 1").groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for (size,) in values(counts_df, "count")]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 4000


def test_as_of_join_matches_brute_force_search(spark, ranges):
    rng = random.Random(2)
    facts = {(generate_skewed_key(rng), rng.randrange(10, 100)) for _ in range(60)}
    rows = [
        (key, generate_skewed_key(rng), rng.choice([None, *range(110)]))
        for key in range(1500)
    ]

    def find_latest(group: str | None, time: int | None) -> int | None:
        times = [
            ts
            for other, ts in facts
            if other == group and time is not None and ts <= time
        ]
        return max(times, default=None)

    joined_df = as_of_join(
        create_local_df(spark, rows, "id int, currency string, entered int"),
        create_local_df(spark, facts, "currency string, quoted int"),
        by=["currency"],
        row_time="entered",
        fact_time="quoted",
        key="id",
    )
    assert values(joined_df, "id", "quoted") == [
        (key, find_latest(*row)) for key, *row in rows
    ]


def test_lower_medians_are_exact(spark, ranges):
    rng = random.Random(3)
    groups = {
        None: [Decimal(rng.randrange(10**9)) / 100 for _ in range(30_000)],
        "closer than doubles tell": [
            Decimal(10**17 + cents) / 100 for cents in range(11)
        ],
        "mostly equal": [Decimal(5)] * 900 + [Decimal(1), Decimal(9)],
        "one": [Decimal(7)],
        "two": [Decimal(2), Decimal(1)],
    }
    rows = [(group, value) for group, amounts in groups.items() for value in amounts]
    df = create_local_df(spark, rows, "account string, value decimal(18,2)")

    assert values(lower_medians(df, ["account"], "value")) == [
        (group, len(amounts), statistics.median_low(amounts))
        for group, amounts in groups.items()
    ]


def test_offset_gaps_match_python_reference(spark, ranges):
    rng = random.Random(4)
    received = {
        0: sorted(
            set(range(20_000)) - {4095, 4096, 8192, *rng.sample(range(20_000), 30)}
        ),
        1: [5, 10**15],
        2: [7],
    }
    rows = [
        (partition, offset)
        for partition, offsets in received.items()
        for offset in offsets
    ]
    df = create_local_df(
        spark, rows + rows[:99], "kafka_partition int, kafka_offset bigint"
    )
    gaps_df = find_offset_gaps(
        df.withColumn("kafka_timestamp", lit(0)), ["kafka_partition"]
    )

    assert values(
        gaps_df.selectExpr("kafka_partition", "before.offset AS low", "after.offset")
    ) == [
        (partition, low, high)
        for partition, offsets in received.items()
        for low, high in zip(offsets, offsets[1:], strict=False)
        if high > low + 1
    ]


def test_overlapping_offset_bitmaps_count_each_message_once(spark):
    def build_bitmaps(start: int, end: int):
        df = spark.range(start, end).selectExpr(
            "id AS kafka_offset", "0 AS kafka_partition"
        )
        return build_offset_bitmaps(df.union(df), [])

    merged_df = merge_offset_bitmaps(
        build_bitmaps(0, 200).union(build_bitmaps(130, 321)), []
    )
    assert values(merged_df.agg(message_count())) == [(321,)]
