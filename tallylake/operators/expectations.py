"""Column-level data quality expectations, evaluated in a single pass over a table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tallylake.functions.money import percent
from tallylake.operators.rules import not_one_of


@dataclass(frozen=True)
class Expectation:
    """A data quality check on a column. ``unexpected`` is the SQL predicate for a violation."""

    name: str
    column: str
    unexpected: str
    ignores_nulls: bool = True


def not_null(column: str) -> Expectation:
    """Expect the column to contain no nulls."""
    return Expectation("not_null", column, f"{column} IS NULL", ignores_nulls=False)


def in_set(column: str, values: Iterable[str], name: str = "in_set") -> Expectation:
    """Expect every non-null value to exactly match one of the given values."""
    return Expectation(name, column, not_one_of(column, values))


def at_least_zero(column: str) -> Expectation:
    """Expect the column to contain no negative values."""
    return Expectation("at_least_zero", column, f"{column} < 0")


def validate(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return one row per expectation with evaluated and unexpected counts and ``success``."""

    def build_counts_sql(expectation: Expectation) -> str:
        row_filter = (
            f"{expectation.column} IS NOT NULL" if expectation.ignores_nulls else "true"
        )
        return f"""struct(
            {expectation.name!r} AS expectation,
            {expectation.column!r} AS column_name,
            count(*) AS element_count,
            count_if({row_filter}) AS evaluated_count,
            count_if({row_filter} AND ({expectation.unexpected})) AS unexpected_count
        )"""

    return (
        df.selectExpr(
            f"array({', '.join(map(build_counts_sql, expectations))}) AS results"
        )
        .select(inline("results"))
        .withColumn(
            "unexpected_pct", percent(col("unexpected_count"), col("evaluated_count"))
        )
        .withColumn("success", col("unexpected_count") == 0)
    )
