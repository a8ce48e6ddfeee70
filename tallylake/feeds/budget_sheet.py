"""Budget sheet feed: clean manually entered rows, publish changed polls and report row changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    isnull,
    lit,
    sha2,
    substring,
    translate,
    when,
)

from tallylake.functions.accounting import LOCAL_CURRENCY
from tallylake.functions.times import iso_text
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import newest_per_key
from tallylake.operators.joins import lookup
from tallylake.operators.ordered import (
    NextValue,
    PreviousValue,
    with_running_columns,
    row_number_in_group,
)
from tallylake.plans.exclusive import table_write_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.endpoints import Endpoint, to_json_object, publish
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.sources.storage import checkpoint
from tallylake.sources.topics import BUDGET_PLAN, MONEY

POLL_KEY = ("sheet_id", "polled_at")

# Columns used for change detection. Reordering rows also counts as a change.
CONTENT_COLUMNS = ("budget_id", "budget_amount", "status")


def clean_sheet(sheet: DataFrame, today: date) -> DataFrame:
    """Trim and cast sheet columns, fill nulls with defaults and drop rows without a budget ID."""

    def clean_string(name: str, default: str = "") -> Column:
        return coalesce(btrim(name, lit(" \t\r\n")), lit(default)).alias(name)

    def parse_int(name: str, default: int) -> Column:
        text = clean_string(name)
        return when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int")).otherwise(
            default
        )

    # Users enter dots or commas as thousands separators and never enter decimals.
    digits = translate(clean_string("budget_amount"), ".,", "")
    amount = (
        when(digits.rlike(r"^[+-]?[0-9]{1,16}\z"), digits).otherwise("0").cast(MONEY)
    )
    return sheet.select(
        *POLL_KEY,
        "row_no",
        clean_string("budget_id"),
        parse_int("fiscal_year", today.year).alias("fiscal_year"),
        parse_int("budget_month", today.month).alias("month"),
        *map(
            clean_string,
            (
                "cost_center",
                "department",
                "account_code",
                "account_name",
                "product_group",
            ),
        ),
        amount.alias("budget_amount"),
        clean_string("currency", LOCAL_CURRENCY),
        *map(clean_string, ("approved_by", "status", "updated_date")),
    ).filter("budget_id <> ''")


def compute_poll_fingerprints(records: DataFrame) -> DataFrame:
    """Compute an order-sensitive ``fingerprint`` of each poll's rows.

    Each row is hashed with its position and the hashes are summed. Sums support partial
    aggregation, so a poll's rows never need to be collected in a single task.
    """
    content = records.select(*POLL_KEY, "row_no", *CONTENT_COLUMNS)
    numbered = with_running_columns(
        content, POLL_KEY, ["row_no"], place=row_number_in_group()
    )
    hashed = numbered.withColumn(
        "digest", sha2(to_json_object(["place", *CONTENT_COLUMNS]), 256)
    )
    hash_parts = [conv(substring("digest", start, 16), 16, 10) for start in (1, 17)]
    hash_sums = [F.sum(part.cast("decimal(28,0)")) for part in hash_parts]
    return hashed.groupBy(*POLL_KEY).agg(
        concat_ws(":", count("*"), *hash_sums).alias("fingerprint")
    )


def detect_changed_polls(
    records: DataFrame, last_changed_polls: DataFrame | None = None
) -> DataFrame:
    """Return the key and fingerprint of each poll whose content differs from the previous poll.

    Args:
        records: Cleaned sheet rows.
        last_changed_polls: Each sheet's latest changed poll before ``records``, as returned by
            an earlier call.
    """
    polls = compute_poll_fingerprints(records).withColumn("is_new", lit(True))
    if last_changed_polls is not None:
        polls = polls.unionByName(last_changed_polls.withColumn("is_new", lit(False)))
    previous_fingerprint = PreviousValue(col("fingerprint"))
    return (
        with_running_columns(
            polls, ["sheet_id"], ["polled_at"], before=previous_fingerprint
        )
        .filter("is_new AND NOT fingerprint <=> before")
        .select(*POLL_KEY, "fingerprint")
    )


def detect_line_changes(records: DataFrame) -> DataFrame:
    """Return the budget lines added, changed or removed in each poll, with old and new values."""
    polls = with_running_columns(
        records.select(*POLL_KEY).distinct(),
        by=["sheet_id"],
        order=["polled_at"],
        next_poll=NextValue(col("polled_at")),
    )
    # Emit each row twice: as the new state for its own poll and the old state for the next.
    line_states = lookup(records, polls, POLL_KEY, "inner").selectExpr(
        "sheet_id",
        "stack(2, polled_at, true, next_poll, false) AS (compared_at, is_new)",
        "budget_id",
        "struct(row_no, budget_amount, status) AS line",
    )
    is_new, line = col("is_new"), col("line")
    is_changed = expr(
        "old.budget_amount <> new.budget_amount OR old.status <> new.status"
    )
    change_type = (
        when(isnull("old"), "ADDED")
        .when(isnull("new"), "REMOVED")
        .when(is_changed, "CHANGED")
    )
    return (
        line_states.filter("compared_at IS NOT NULL")
        .groupBy("sheet_id", col("compared_at").alias("polled_at"), "budget_id")
        .agg(
            F.max(when(~is_new, line)).alias("old"),
            F.max(when(is_new, line)).alias("new"),
        )
        .withColumn("change_type", change_type)
        .filter("change_type IS NOT NULL")
        .selectExpr(
            *POLL_KEY,
            "budget_id",
            "change_type",
            "old.budget_amount AS old_amount",
            "new.budget_amount AS new_amount",
            "old.status AS old_status",
            "new.status AS new_status",
        )
    )


def budget_sheet_clean(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert manually entered budget sheet rows to typed records."""
    lake = Lakehouse(spark, input_dir, settings)
    return clean_sheet(lake.text_input("budget_sheet"), lake.today)


def budget_sheet_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List which budget lines were added, changed or removed between polls of a sheet."""
    lake = Lakehouse(spark, input_dir, settings)
    return detect_line_changes(clean_sheet(lake.input("budget_sheet"), lake.today))


def budget_sheet_publish(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    sink: Endpoint | None = None,
) -> DataFrame:
    """Publish and return all rows of each poll in which the sheet changed.

    Delivery is at-least-once: fingerprints are saved only after publishing, so a failure between
    the two steps causes the messages to be resent.
    """
    lake = Lakehouse(spark, input_dir, settings)
    state_table = lake.monthly_log("state", "budget_sheet_fingerprints")
    with table_write_lock(lake, state_table.path):
        return _publish_changed_polls(
            lake, state_table, sink or lake.outbox(BUDGET_PLAN.name)
        )


def _publish_changed_polls(
    lake: Lakehouse, state_table: KeyPartitionedTable, sink: Endpoint
) -> DataFrame:
    sheet = lake.text_input("budget_sheet")
    last_changed_polls = None
    if (published := state_table.read()) is not None:
        last_changed_polls = newest_per_key(
            published, ["sheet_id"], ["polled_at", "fingerprint"], "polled_at"
        )
        high_water_marks = last_changed_polls.selectExpr(
            "sheet_id", "polled_at AS since"
        )
        sheet = lookup(sheet, high_water_marks, "sheet_id").filter(
            "since IS NULL OR polled_at > since"
        )

    records = checkpoint(clean_sheet(sheet, lake.today))
    changed_polls = checkpoint(detect_changed_polls(records, last_changed_polls))
    output_df = lookup(records, changed_polls, POLL_KEY, "left_semi").withColumn(
        "version", lit(1)
    )

    metadata_columns = {
        "source": lit("BUDGET_SHEET"),
        "_ingested_at": iso_text("polled_at"),
        "_topic": lit(BUDGET_PLAN.name),
    }
    message = to_json_object(
        [*dict.fromkeys([*BUDGET_PLAN.fields, "sheet_id", *metadata_columns])]
    )
    publish(
        output_df.withColumns(metadata_columns),
        col("budget_id"),
        message,
        BUDGET_PLAN.name,
        sink,
    )
    state_table.append(changed_polls)
    return output_df.withColumnRenamed("budget_id", "message_key")
