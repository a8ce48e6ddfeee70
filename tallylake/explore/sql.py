"""Ad hoc SQL queries across all layers, with tables referenced by name."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallylake.catalog import get_table_readers
from tallylake.lakehouse import Lakehouse
from tallylake.settings import DEFAULTS, Settings

# Pivots the management report metrics into one row per accounting month.
MONTHLY_OVERVIEW_SQL = """
    WITH figures (month, figure, value) AS (
      SELECT posting_month, 'revenue_vnd', revenue_vnd FROM gold_revenue_by_product
      UNION ALL
      SELECT fiscal_year || '-' || lpad(month, 2, '0'), 'budget_vnd', budget_amount
      FROM silver_budget_plan
      UNION ALL
      SELECT invoice_month, 'invoiced_vnd', coalesce(amount_vnd, amount)
      FROM silver_receivables
      WHERE NOT _is_deleted AND customer_id IN (SELECT customer_id FROM silver_customers)
      UNION ALL
      SELECT invoice_month, 'rejected_payables', 1 FROM quarantine_accounts_payable
    )
    SELECT * FROM figures PIVOT (
      sum(value) FOR figure IN ('revenue_vnd', 'budget_vnd', 'invoiced_vnd', 'rejected_payables')
    )
"""

# Constructs that allow code execution: JVM reflection, IDENTIFIER and variable substitution (which
# could build such calls), and script transforms (USING not followed by a join's column list).
_UNSAFE_SQL_PATTERN = re.compile(
    r"\b(reflect|try_reflect|java_method|identifier|using(?!\s*\())\b|\$\{",
    re.IGNORECASE | re.ASCII,
)

_SQL_ON_FILES_CONF = "spark.sql.runSQLOnFiles"
_conf_lock = threading.Lock()


class QueryError(ValueError):
    """Raised when a SQL statement can't be run. The message is user-facing."""


@contextmanager
def _disable_sql_on_files(spark: SparkSession) -> Iterator[None]:
    with _conf_lock:
        original_value = spark.conf.get(_SQL_ON_FILES_CONF)
        spark.conf.set(_SQL_ON_FILES_CONF, "false")
        try:
            yield
        finally:
            spark.conf.set(_SQL_ON_FILES_CONF, original_value)


def run_sql(lake: Lakehouse, statement: str) -> DataFrame:
    """Run a query, registering the tables it references as session-scoped temporary views.

    Rejects commands, path-based table references and keywords that allow code execution. This
    guards against mistakes but is not a sandbox: other tables in the session remain accessible.
    """
    if unsafe_match := _UNSAFE_SQL_PATTERN.search(statement):
        raise QueryError(
            f"A statement may not contain the word {unsafe_match[0]} in that place"
        )
    readers = get_table_readers(lake)
    for name in readers.keys() & set(re.findall(r"\w+", statement.lower())):
        if (df := readers[name]()) is not None:
            df.createOrReplaceTempView(name)
    try:
        with _disable_sql_on_files(lake.spark):
            # Wrap the statement in parentheses so anything other than a query fails to parse.
            return lake.spark.sql(f"({statement.strip().rstrip(';')}\n)")
    except AnalysisException as error:
        reason = str(error).strip().partition(" SQLSTATE")[0]
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            reason = f"{reason.partition('. ')[0]}. The tables are: {', '.join(sorted(readers))}"
        raise QueryError(reason) from None


def adhoc_sql(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    statement: str = MONTHLY_OVERVIEW_SQL,
) -> DataFrame:
    """Run a query over the bronze, silver, quarantine and gold tables.

    Raises:
        QueryError: If the statement is not a query or references an object that doesn't exist.
    """
    return run_sql(Lakehouse(spark, input_dir, settings), statement)
