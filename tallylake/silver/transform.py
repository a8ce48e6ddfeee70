"""Transform bronze messages into silver and quarantine rows, for batch and streaming loads."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, struct

from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import VERSION, decode
from tallylake.operators.joins import broadcast_if_small, lookup
from tallylake.operators.rules import Rule, apply_rules, with_error_reasons
from tallylake.rule_set import STANDARD_RULES, RuleSet
from tallylake.silver.tables import COST_CENTER_REQUIRED, SilverTable
from tallylake.sources.inputs import POSITION_COLUMNS
from tallylake.sources.keyed_table import PART_COLUMN

# Validation outcomes. The first two are routed to quarantine, the others to silver.
OUTCOMES = ("unreadable", "rejected", "deletes", "clean")

# Ordering column for selecting a row's values: any valid change ranks above any delete.
VALUES_VERSION = "_values_version"

_MALFORMED_JSON_RULE = Rule(
    "MALFORMED_JSON", "raw_payload", "dq_malformed_json", "shape = 'UNREADABLE'"
)
_OUTCOME_SQL = """
    CASE
      WHEN dq_malformed_json THEN 'unreadable'
      WHEN NOT dq_is_clean THEN 'rejected'
      WHEN _is_deleted THEN 'deletes'
      ELSE 'clean'
    END
"""


def validate_messages(
    messages_df: DataFrame,
    table: SilverTable,
    today: date,
    rule_set: RuleSet = STANDARD_RULES,
    accounts_df: DataFrame | None = None,
) -> DataFrame:
    """Parse each message and add its derived columns, rule flags and ``outcome``.

    Args:
        accounts_df: Account attributes referenced by the rules, joined on ``account_id``.
    """
    rules = [
        rule.only_where(
            "shape <> 'UNREADABLE'" if rule.column == table.key else "NOT _is_deleted"
        )
        for rule in table.under(rule_set).rules
    ]
    derived_columns = table.derive() | table.rederive(today, rule_set)
    records_df = decode(messages_df, table.topic, table.fields).withColumns(
        derived_columns
    )
    if accounts_df is not None:
        records_df = lookup(records_df, accounts_df, "account_id")
    return apply_rules(records_df, [_MALFORMED_JSON_RULE, *rules], today).withColumn(
        "outcome", expr(_OUTCOME_SQL)
    )


def validate_lake_messages(
    lake: Lakehouse, messages_df: DataFrame, table: SilverTable
) -> DataFrame:
    """Run ``validate_messages`` with the lakehouse's current date and rule set."""
    rule_set = lake.settings.rules
    needs_accounts = (
        rule_set.cost_center_by_account and COST_CENTER_REQUIRED in table.rules
    )
    return validate_messages(
        messages_df,
        table,
        lake.today,
        rule_set,
        chart(lake) if needs_accounts else None,
    )


def chart(lake: Lakehouse) -> DataFrame:
    """Read each account's ``allows_cost_center`` flag from the chart of accounts."""
    accounts_df = lake.input("chart_of_accounts")
    return broadcast_if_small(accounts_df.select("account_id", "allows_cost_center"))


def with_errors(validated_df: DataFrame, table: SilverTable) -> DataFrame:
    """Add error columns listing the rules that each message violates."""
    return with_error_reasons(validated_df, [_MALFORMED_JSON_RULE, *table.rules])


def silver_rows(
    validated_df: DataFrame, table: SilverTable, loaded_at: datetime
) -> DataFrame:
    """Merge valid changes and deletes with a non-null key into one row per key."""
    merged_df = merge_versions(_select_accepted_rows(validated_df, table), table.key)
    return merged_df.withColumn("_silver_loaded_at", lit(loaded_at))


def to_silver_versions(
    validated_df: DataFrame, table: SilverTable, loaded_at: datetime
) -> DataFrame:
    """Return one row per valid change or keyed delete. Merging these yields ``silver_rows``."""
    return _select_accepted_rows(validated_df, table).withColumn(
        "_silver_loaded_at", lit(loaded_at)
    )


def _select_accepted_rows(validated_df: DataFrame, table: SilverTable) -> DataFrame:
    return validated_df.filter("dq_is_clean").selectExpr(
        table.key,
        *table.values,
        *table.flags,
        "_is_deleted",
        "ingested_at AS _ingested_at",
        VERSION,
        f"struct(NOT _is_deleted AS is_clean, {VERSION}) AS {VALUES_VERSION}",
    )


def merge_versions(versions: DataFrame, key: str) -> DataFrame:
    """Merge all versions of each key into one row with the same columns.

    Values come from the latest valid change, so a soft-deleted row retains its last values.
    ``_is_deleted`` comes from the latest message overall. The merge is commutative, associative
    and idempotent, so incremental loads give the same result as a full load.
    When a large load is split into parts, each key is assigned to the first part containing it.
    """
    max_columns = [
        column
        for column in ("_ingested_at", "_silver_loaded_at", VERSION, VALUES_VERSION)
        if column in versions.columns
    ]
    min_columns = [PART_COLUMN] if PART_COLUMN in versions.columns else []
    metadata_columns = ("_is_deleted", *max_columns, *min_columns)
    value_columns = [
        name for name in versions.columns if name not in (key, *metadata_columns)
    ]
    merged_df = versions.groupBy(key).agg(
        max_by(struct(*value_columns), VALUES_VERSION).alias("_values"),
        max_by("_is_deleted", VERSION).alias("_is_deleted"),
        *(F.max(column).alias(column) for column in max_columns),
        *(F.min(column).alias(column) for column in min_columns),
    )
    return merged_df.selectExpr(key, "_values.*", *metadata_columns)


def quarantine_rows(validated_df: DataFrame, table: SilverTable) -> DataFrame:
    """Return malformed or invalid messages with their error reasons, including duplicates."""
    audit_columns = (
        [_MALFORMED_JSON_RULE.flag, *table.flags, "raw_payload"]
        if table.keeps_evidence
        else []
    )
    return with_errors(validated_df.filter("NOT dq_is_clean"), table).selectExpr(
        *POSITION_COLUMNS,
        f"'{table.source}' AS _source_table",
        table.key,
        *table.values,
        "_is_deleted",
        *audit_columns,
        "_error_type",
        "_error_column",
        "all_errors",
        "ingested_at AS _quarantined_at",
    )
