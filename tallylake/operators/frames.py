"""Utilities for creating and combining DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, first, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as the stage results of a run.

    Using Arrow embeds the rows in the query plan, so reading them needs no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it only once per row.

    Predicate pushdown copies projected expressions into the filter, which would repeat a parse
    for every reference to a parsed field. Using a generator blocks that pushdown.
    """
    return inline(array(struct_col))


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. For wide rows this is twice as fast as ``dropDuplicates``."""
    first_row = first(F.struct(*df.columns)).alias("_kept")
    return df.groupBy(*key).agg(first_row).select("_kept.*")


def run_with_metric[T](
    df: DataFrame, action: Callable[[DataFrame], T], metric: Column | None = None
) -> tuple[T, int]:
    """Run an action and return its result with a count or sum observed in the same pass.

    Args:
        action: Must evaluate all rows, for example by writing them.
        metric: An integer-valued aggregate expression; defaults to the row count.
    """
    observation = Observation()
    metric = count("*") if metric is None else metric
    result = action(df.observe(observation, metric.alias("measure")))
    return result, observation.get.get("measure") or 0


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of a batch or streaming DataFrame."""
    return df.sparkSession.createDataFrame([], df.schema).limit(0)
