"""Validate database-style foreign key, unique and check constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    when,
)

from tallylake.concurrency import run_in_parallel
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_with_label, union_all
from tallylake.operators.joins import broadcast_if_small, lookup
from tallylake.operators.rules import not_one_of
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.tables import GENERAL_LEDGER, PAYABLES, RECEIVABLES, SilverTable
from tallylake.sources.storage import checkpoint
from tallylake.sources.topics import COST_CENTERS, CUSTOMERS, HEADERS, LINES, VENDORS

FOREIGN_KEYS = {
    GENERAL_LEDGER: (
        "txn_id",
        "account_id",
        "cost_center",
        "plant",
        "customer_id",
        "vendor_id",
    ),
    RECEIVABLES: ("txn_id", "customer_id", "plant"),
    PAYABLES: ("txn_id", "vendor_id", "plant"),
}

_MISSING_REFERENCE_COLUMNS = ("column_name", "missing_value")

UNIQUE_KEYS = {
    GENERAL_LEDGER: ("txn_id", "line_item"),
    RECEIVABLES: ("invoice_no",),
    PAYABLES: ("invoice_no",),
}

# Predicates on a ledger line joined to its account. Account flags are null for unknown accounts.
POSTING_VIOLATIONS = {
    "INVALID_SIDE": not_one_of("debit_credit", ["D", "C"]),
    "UNKNOWN_ACCOUNT": "is_known IS NULL",
    "INACTIVE_ACCOUNT": "NOT is_active",
    "COST_CENTER_MISSING": "allows_cost_center AND cost_center IS NULL",
    "COST_CENTER_NOT_ALLOWED": "NOT allows_cost_center AND cost_center IS NOT NULL",
    "PARTNER_MISSING": "requires_partner AND customer_id IS NULL AND vendor_id IS NULL",
}

# Periods 13 to 16 are special periods for December's closing entries.
LAST_MONTH = 12
LAST_PERIOD = 16


def referential_integrity(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find foreign keys in lines and invoices that reference a missing header or master record.

    Inactive parent records count as present; deleted ones count as missing.
    """
    lake = Lakehouse(spark, input_dir, settings)

    def unpivot_foreign_keys(table: SilverTable) -> DataFrame:
        columns = list(FOREIGN_KEYS[table])
        records = lake.current(table.topic, *columns).withColumnRenamed(
            table.key, "record_id"
        )
        refs = checkpoint(records).unpivot(
            "record_id", columns, *_MISSING_REFERENCE_COLUMNS
        )
        return refs.select(lit(table.source).alias("source_table"), "*")

    refs = union_all(run_in_parallel(spark, unpivot_foreign_keys, FOREIGN_KEYS)).dropna(
        subset="missing_value"
    )
    header_refs, master_refs = (
        refs.filter(f"column_name {op} 'txn_id'") for op in ("=", "<>")
    )
    master_keys = {
        "account_id": lake.input("chart_of_accounts").select("account_id"),
        "plant": lake.input("plants").select("plant_id"),
        "cost_center": lake.current(COST_CENTERS),
        "customer_id": lake.current(CUSTOMERS),
        "vendor_id": lake.current(VENDORS),
    }
    # Master data keys have low cardinality, so check distinct values instead of every record.
    missing_keys = (
        master_refs.select(*_MISSING_REFERENCE_COLUMNS)
        .distinct()
        .join(_keys(master_keys), list(_MISSING_REFERENCE_COLUMNS), "left_anti")
    )
    orphaned_refs = lookup(
        master_refs,
        broadcast_if_small(missing_keys),
        _MISSING_REFERENCE_COLUMNS,
        "left_semi",
    )
    header_keys = _keys({"txn_id": lake.current(HEADERS)})
    return orphaned_refs.unionByName(
        lookup(header_refs, header_keys, _MISSING_REFERENCE_COLUMNS, "left_anti")
    )


def _keys(parent_dfs: Mapping[str, DataFrame]) -> DataFrame:
    key_dfs = {column: df.toDF("missing_value") for column, df in parent_dfs.items()}
    return union_with_label("column_name", key_dfs)


def uniqueness_violations(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate invoice numbers and duplicate line numbers within a document."""
    lake = Lakehouse(spark, input_dir, settings)
    keys_by_table = {
        table.source: lake.current(table.topic, *columns)
        .dropna()
        .withColumnsRenamed({table.key: "record_id", columns[0]: "key_value"})
        for table, columns in UNIQUE_KEYS.items()
    }
    return (
        union_with_label("source_table", keys_by_table)
        .groupBy("source_table", "key_value", "line_item")
        .agg(
            count("*").alias("record_count"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
        )
        .filter("record_count > 1")
    )


def ledger_posting_rules(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate ledger lines against the allowed debit/credit codes and the chart of accounts."""
    lake = Lakehouse(spark, input_dir, settings)
    fields = ("account_id", "debit_credit", "cost_center", "customer_id", "vendor_id")
    accounts = lake.input("chart_of_accounts").withColumn("is_known", lit(True))
    violations = [
        when(expr(condition), name) for name, condition in POSTING_VIOLATIONS.items()
    ]
    return (
        lookup(lake.current(LINES, *fields), accounts, "account_id")
        .select("gl_id", explode(array(*violations)).alias("violation"), "account_id")
        .filter("violation IS NOT NULL")
    )


def fiscal_period_check(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find documents whose fiscal year or period is invalid or doesn't match the posting date."""
    lake = Lakehouse(spark, input_dir, settings)
    year = F.year("posting_date")
    month = F.month("posting_date")
    period = col("fiscal_period")
    finding = (
        when(period.isNull() | ~period.between(1, LAST_PERIOD), "PERIOD_OUT_OF_RANGE")
        .when(isnull("posting_date"), "NO_POSTING_DATE")
        .when(~year.eqNullSafe(col("fiscal_year")), "YEAR_MISMATCH")
        .when(least(period, lit(LAST_MONTH)) != month, "PERIOD_MISMATCH")
    )
    period_cols = ("posting_date", "fiscal_year", "fiscal_period")
    return (
        lake.current(HEADERS, *period_cols)
        .select(
            "txn_id",
            finding.alias("finding"),
            *period_cols,
            year.alias("expected_year"),
            month.alias("expected_period"),
        )
        .filter("finding IS NOT NULL")
    )
