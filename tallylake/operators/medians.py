"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx, when

from tallylake.operators.joins import lookup
from tallylake.operators.ordered import RunningSum, with_running_columns

# The sketch's rank error is at most 1/10,000 of the group size, or 1% of the bracket's margin.
_BRACKET_QUANTILES = [0.49, 0.51]
_SKETCH_ACCURACY = 10_000


def lower_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``group_size`` n and ``median``, the value at rank ceil(n / 2).

    Approximate percentiles first give lower and upper bounds for the median. Values below the
    bounds are only counted and values above are filtered out, so only the middle of each group
    is shuffled and ranked. The input is read twice, and ``value_col`` must not contain nulls.
    """
    approx_value = col(value_col).cast("double")
    bounds = df.groupBy(*by).agg(
        count("*").alias("group_size"),
        percentile_approx(approx_value, _BRACKET_QUANTILES, _SKETCH_ACCURACY).alias(
            "bracket"
        ),
    )
    candidates = (
        lookup(df.select(*by, value_col), bounds, by, "inner", match_nulls=True)
        .filter(approx_value <= col("bracket")[1])
        .withColumn("median", when(approx_value >= col("bracket")[0], col(value_col)))
        .groupBy(*by, "group_size", "median")
        .agg(count("*").alias("repeats"))
    )
    ranked = with_running_columns(
        candidates, by, ["median"], reached=RunningSum(col("repeats"))
    )
    covers_median_rank = (
        "(group_size + 1) DIV 2 BETWEEN reached - repeats + 1 AND reached"
    )
    return ranked.filter(covers_median_rank).select(*by, "group_size", "median")
