"""Row-level data quality rules: flag each row's violations and report the first error."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule.

    Attributes:
        error_type: The error code reported for a violation.
        column: The column that the error is attributed to.
        flag: Name of the boolean column that marks a violation.
        broken_when: SQL predicate that matches invalid rows. ``:today`` is a placeholder for
            the validation date. A null result is not a violation, so flags are never null.
    """

    error_type: str
    column: str
    flag: str
    broken_when: str

    def only_where(self, condition: str) -> "Rule":
        """Return a copy of the rule that applies only to rows matching an SQL condition."""
        return replace(self, broken_when=f"({condition}) AND ({self.broken_when})")


def not_one_of(column: str, values: Iterable[str]) -> str:
    """Build an SQL predicate that is true when the column is null or not in ``values``."""
    return f"({column} IN ({', '.join(map(repr, values))})) IS NOT TRUE"


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], today: date | None = None
) -> DataFrame:
    """Add each rule's flag and ``dq_is_clean``. No row is dropped."""

    def build_flag_expr(rule: Rule) -> str:
        condition = rule.broken_when.replace(":today", f"DATE '{today}'")
        return f"({condition}) IS TRUE AS {rule.flag}"

    is_clean = f"NOT ({' OR '.join(rule.flag for rule in rules)}) AS dq_is_clean"
    return df.selectExpr("*", *map(build_flag_expr, rules)).selectExpr("*", is_clean)


def with_error_reasons(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``all_errors`` in rule order, and the first's ``_error_type`` and ``_error_column``."""
    error_types = ", ".join(
        f"IF({rule.flag}, {rule.error_type!r}, NULL)" for rule in rules
    )
    error_columns = ", ".join(
        f"IF({rule.flag}, {rule.column!r}, NULL)" for rule in rules
    )
    return flagged.selectExpr(
        "*",
        f"array_compact(array({error_types})) AS all_errors",
        f"coalesce({error_types}) AS _error_type",
        f"coalesce({error_columns}) AS _error_column",
    )
