"""Document lifecycle controls: duplicate postings, change auditing and reversals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tallylake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_epoch_millis,
)
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import VERSION
from tallylake.operators.graphs import find_roots
from tallylake.operators.joins import lookup
from tallylake.operators.ordered import PreviousValue, with_running_columns
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.inputs import POSITION_COLUMNS
from tallylake.sources.storage import checkpoint
from tallylake.sources.topics import HEADERS

# Match keys that identify duplicate documents, by reason code.
DUPLICATE_REASONS = {
    "SAME_NUMBER": ("company_code", "fiscal_year", "doc_number"),
    "SAME_CONTENT": (
        "company_code",
        "doc_type",
        "reference",
        "currency",
        "total_debit",
    ),
}
RESUBMIT_WINDOW_HOURS = 24

AUDITED_FIELDS = (
    "company_code",
    "currency",
    "fiscal_period",
    "posting_date",
    "status",
    "total_credit",
    "total_debit",
)


def duplicate_postings(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find documents that reuse a document number, or duplicate another's content within 24 hours.

    Each is paired only with its immediate predecessor, so n copies produce n - 1 rows.
    """
    lake = Lakehouse(spark, input_dir, settings)
    fields = dict.fromkeys(
        field for key_cols in DUPLICATE_REASONS.values() for field in key_cols
    )
    match_keys = [
        struct(
            lit(reason).alias("reason"),
            array(*(col(field).cast("string") for field in key_cols)).alias("shared"),
        )
        for reason, key_cols in DUPLICATE_REASONS.items()
    ]
    is_same_number = col("reason") == "SAME_NUMBER"
    candidates = (
        lake.current(HEADERS, *fields, "entry_date")
        .select("*", inline(array(*match_keys)))
        .filter(forall("shared", isnotnull))
        .filter(is_same_number | expr("reference <> '' AND entry_date IS NOT NULL"))
        .select(
            "reason", "shared", "txn_id", unix_micros("entry_date").alias("entered")
        )
    )
    return (
        with_running_columns(
            candidates,
            by=["reason", "shared"],
            order=["entered", "txn_id"],
            previous=PreviousValue(struct("txn_id", "entered")),
        )
        .filter("previous IS NOT NULL")
        .withColumn("gap", col("entered") - col("previous.entered"))
        .filter(
            is_same_number | (col("gap") <= RESUBMIT_WINDOW_HOURS * MICROS_PER_HOUR)
        )
        .selectExpr(
            "txn_id",
            "reason",
            "previous.txn_id AS previous_txn_id",
            f"gap DIV {MICROS_PER_SECOND} AS gap_seconds",
        )
    )


def document_change_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List header edits, deletions and restorations, flagging changes to posted documents."""
    lake = Lakehouse(spark, input_dir, settings)
    changes = (
        lake.changes(HEADERS, "txn_id", *AUDITED_FIELDS)
        .filter("txn_id IS NOT NULL")
        .select(
            "txn_id", VERSION, struct(*AUDITED_FIELDS, "_is_deleted").alias("after")
        )
        .distinct()
    )
    before, after = col("before"), col("after")
    was_deleted = before["_is_deleted"]
    is_deleted = after["_is_deleted"]
    is_edited = ~was_deleted & ~is_deleted & (before != after)
    action = (
        when(is_deleted & ~was_deleted, "DELETED")
        .when(was_deleted & ~is_deleted, "RESTORED")
        .when(is_edited, "EDITED")
    )
    changed_fields = [
        when(is_edited & ~before[name].eqNullSafe(after[name]), name)
        for name in AUDITED_FIELDS
    ]
    return (
        with_running_columns(
            changes, ["txn_id"], [VERSION], before=PreviousValue(after)
        )
        .filter(action.isNotNull())
        .select(
            *(f"{VERSION}.{column}" for column in POSITION_COLUMNS),
            "txn_id",
            from_epoch_millis(col(VERSION)["time"]).alias("changed_at"),
            action.alias("action"),
            array_compact(array(*changed_fields)).alias("changed_fields"),
            (~was_deleted & before["status"].eqNullSafe("POSTED")).alias("was_posted"),
        )
    )


def reversal_chains(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each reversal back to the original posting, following chained reversals.

    The outcome is RESOLVED, DANGLING (the chain references a missing document), or CYCLE.
    """
    lake = Lakehouse(spark, input_dir, settings)
    headers = checkpoint(
        lake.current(HEADERS, "company_code", "doc_number", "reversal_doc")
    )
    txn_lookup = headers.groupBy(
        "company_code", col("doc_number").alias("reversal_doc")
    ).agg(F.min("txn_id").alias("reversed_txn_id"))
    # Wrap nodes in structs so an unmatched document number can point to a node with a null ID.
    edges = lookup(
        headers.filter("reversal_doc IS NOT NULL"),
        txn_lookup,
        ["company_code", "reversal_doc"],
    ).selectExpr(
        "struct(txn_id) AS node", "struct(reversed_txn_id AS txn_id) AS target"
    )

    is_resolved = isnotnull("end.txn_id")
    outcome = (
        when(is_resolved, "RESOLVED").when(isnull("end"), "CYCLE").otherwise("DANGLING")
    )
    depth = when(is_resolved, col("steps")).cast("int")
    return find_roots(edges).select(
        "node.txn_id",
        outcome.alias("outcome"),
        col("end.txn_id").alias("original_txn_id"),
        depth.alias("depth"),
        (depth % 2 == 1).alias("cancels_original"),
    )
