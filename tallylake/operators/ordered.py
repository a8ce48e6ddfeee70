"""Skew-tolerant running totals and lag/lead values over ordered groups of any size.

A plain window sends each group to one task, and one account or customer can hold a third of
all rows. These operators range-partition the rows evenly by group and sort order, so a large
group spans many partitions. The window is evaluated within each range and then combined with
a carryover aggregated from the group's other ranges.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    desc,
    inline,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallylake.operators.joins import lookup
from tallylake.sources.storage import checkpoint

_RANGE = "_range"


@dataclass(frozen=True)
class RunningColumn(ABC):
    """A column computed from the preceding rows, or from the following rows if ``backwards``."""

    value: Column
    backwards: ClassVar[bool] = False

    @abstractmethod
    def of_earlier(self, value: Column, window: WindowSpec) -> Column:
        """Aggregate over a window of preceding row values or preceding range summaries."""

    @abstractmethod
    def of_range(self, value: Column, sort_key: Column) -> Column:
        """Return an aggregate that summarizes a group's rows within one range."""

    @abstractmethod
    def result(self, current: Column, in_range: Column, carryover: Column) -> Column:
        """Combine the current value, the in-range window result and the range's carryover."""


class RunningSum(RunningColumn):
    """Cumulative sum up to and including the current row. The value must not be null."""

    def of_earlier(self, value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window)

    def of_range(self, value: Column, sort_key: Column) -> Column:
        return F.sum(value)

    def result(self, current: Column, in_range: Column, carryover: Column) -> Column:
        return current + zeroifnull(in_range) + zeroifnull(carryover)


class PreviousValue(RunningColumn):
    """The last non-null value before the current row. Pass a struct to get the adjacent row."""

    def of_earlier(self, value: Column, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(window)

    def of_range(self, value: Column, sort_key: Column) -> Column:
        agg_func = min_by if self.backwards else max_by
        return agg_func(value, when(value.isNotNull(), sort_key))

    def result(self, current: Column, in_range: Column, carryover: Column) -> Column:
        return coalesce(in_range, carryover)


class NextValue(PreviousValue):
    """The first non-null value after the current row."""

    backwards = True


def row_number_in_group() -> RunningSum:
    """Return a running column that numbers the rows of each group, starting at 1."""
    return RunningSum(lit(1))


def with_running_columns(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **columns: RunningColumn
) -> DataFrame:
    """Add running columns, computed per group in the given order.

    Args:
        df: The input. It is eagerly evaluated and checkpointed by this call.
        by: The grouping columns; null is treated as a regular key value.
        order: Sort columns, ascending with nulls first. There must be no ties within a group.
        columns: The columns to add, by name.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable before they are used.
    ranged = checkpoint(
        df.withColumns({name: column.value for name, column in columns.items()})
        .repartitionByRange(*by, *order)
        .withColumn(_RANGE, spark_partition_id())
    )
    if (num_ranges := ranged.rdd.getNumPartitions()) > 1:
        carryover = broadcast(_compute_range_carryover(ranged, by, order, columns))
        # Hash partitioning would put several ranges in one task and leave other tasks empty.
        partitioned = ranged.repartitionById(num_ranges, _RANGE)
        partitioned = lookup(partitioned, carryover, [_RANGE, *by], match_nulls=True)
    else:
        partitioned = ranged.withColumns(
            {f"_carried_{name}": lit(None) for name in columns}
        )

    def build_column(name: str, column: RunningColumn) -> Column:
        in_range = column.of_earlier(
            F.col(name), _preceding_window([*by, _RANGE], order, column)
        )
        return column.result(F.col(name), in_range, F.col(f"_carried_{name}")).alias(
            name
        )

    passthrough_cols = [name for name in df.columns if name not in columns]
    return partitioned.select(
        *passthrough_cols,
        *(build_column(name, column) for name, column in columns.items()),
    )


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    by: Sequence[str],
    row_time: str,
    fact_time: str,
    key: str,
) -> DataFrame:
    """Left-join each row to the latest fact in its group at or before the row's time.

    Rows and facts are unioned, sorted and forward-filled, so no candidate pairs are generated.

    Args:
        facts: At most one row per group and non-null time.
        key: A unique row identifier, so rows with the same time can be spread over tasks.
    """
    fact_cols = [column for column in facts.columns if column not in by]
    events = facts.select(
        *by, F.col(fact_time).alias(row_time), struct(*fact_cols).alias("_fact")
    )
    # Facts have a null key, so they sort before rows with the same time.
    combined = df.unionByName(events, allowMissingColumns=True)
    return (
        with_running_columns(
            combined, by, [row_time, key], _fact=PreviousValue(F.col("_fact"))
        )
        .filter(F.col(key).isNotNull())
        .select(*df.columns, "_fact.*")
    )


def _compute_range_carryover(
    ranged: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: dict[str, RunningColumn],
) -> DataFrame:
    """Compute the values that each group carries into a range from its other ranges.

    Only the first and last group of a range can cross its boundaries. The result therefore has
    at most two rows per shuffle partition, regardless of the data, and is safe to broadcast.
    """
    group_key = struct(*by)
    boundary_groups = (
        ranged.groupBy(_RANGE)
        .agg(array_distinct(array(F.min(group_key), F.max(group_key))).alias("groups"))
        .select(_RANGE, inline("groups"))
    )
    boundary_rows = lookup(
        ranged, broadcast(boundary_groups), [_RANGE, *by], "left_semi", True
    )
    summaries = boundary_rows.groupBy(_RANGE, *by).agg(
        *(
            col.of_range(F.col(name), struct(*order)).alias(name)
            for name, col in columns.items()
        )
    )
    carryover_cols = [
        column.of_earlier(F.col(name), _preceding_window(by, [_RANGE], column)).alias(
            f"_carried_{name}"
        )
        for name, column in columns.items()
    ]
    return summaries.select(_RANGE, *by, *carryover_cols)


def _preceding_window(
    by: Sequence[str], order: Sequence[str], column: RunningColumn
) -> WindowSpec:
    """Return a window over a group's strictly preceding rows, in the column's sort direction."""
    direction = desc if column.backwards else asc
    window = Window.partitionBy(*by).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
