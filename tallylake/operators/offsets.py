"""Kafka offset bitmaps for distinct message counts, and offset gap detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    col,
    collect_set,
    concat,
    expr,
    get,
    inline,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallylake.operators.ordered import PreviousValue, with_running_columns

# Key of one bitmap word, which stores 64 consecutive offsets of a Kafka partition.
WORD = ("kafka_partition", "offset_word")

_BLOCK_BITS = 12


def build_offset_bitmaps(messages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a bitmap of each group's messages, with one ``offset_bits`` word per 64 offsets.

    Setting a bit is idempotent, so bitmaps from different batches can be merged without double
    counting duplicate rows or replayed batches. They are also much smaller than offset lists.
    """
    return merge_offset_bitmaps(offset_bits(messages), by)


def offset_bits(messages: DataFrame) -> DataFrame:
    """Add each message's bitmap word index and a bitmask with only its offset's bit set."""
    return messages.selectExpr(
        "*",
        "shiftright(kafka_offset, 6) AS offset_word",
        "shiftleft(1L, CAST(kafka_offset & 63 AS INT)) AS offset_bits",
    )


def merge_offset_bitmaps(bitmaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's offset bitmaps with a bitwise OR."""
    return bitmaps.groupBy(*by, *WORD).agg(bit_or("offset_bits").alias("offset_bits"))


def message_count(condition: Column | None = None) -> Column:
    """Return an aggregate that counts the messages in merged bitmaps matching ``condition``."""
    bit_count = F.bit_count("offset_bits")
    return zeroifnull(
        F.sum(bit_count if condition is None else when(condition, bit_count))
    )


def find_offset_gaps(messages: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find each range of missing offsets between two received messages, per group.

    Offsets are collected in blocks of 4,096 to bound the array size. Gaps within a block are
    found locally; only a block's first and last offsets are compared with adjacent blocks.

    Returns:
        The grouping columns, and the ``offset`` and ``time`` of the messages ``before`` and
        ``after`` each gap.
    """
    message = expr("struct(kafka_offset AS offset, kafka_timestamp AS time)")
    received = col("present")
    adjacent_pairs = transform(
        received,
        lambda after, index: _gap_struct(before=get(received, index - 1), after=after),
    )
    blocks = (
        messages.groupBy(*by, shiftright("kafka_offset", _BLOCK_BITS).alias("block"))
        .agg(sort_array(collect_set(message)).alias("present"))
        .select(
            *by,
            "block",
            array_min(received).alias("first"),
            array_max(received).alias("last"),
            F.filter(adjacent_pairs, _has_missing_offsets).alias("inner_gaps"),
        )
    )
    lagged = with_running_columns(
        blocks, by, ["block"], last_before=PreviousValue(col("last"))
    )
    leading_gap = F.filter(
        array(_gap_struct(col("last_before"), col("first"))), _has_missing_offsets
    )
    return lagged.select(*by, inline(concat(leading_gap, "inner_gaps")))


def _gap_struct(before: Column, after: Column) -> Column:
    return struct(before.alias("before"), after.alias("after"))


def _has_missing_offsets(gap: Column) -> Column:
    return gap["after"]["offset"] > gap["before"]["offset"] + 1
