"""Customer history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from tallylake.functions.times import from_epoch_millis
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import VERSION, decode
from tallylake.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    with_running_columns,
)
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.topics import CUSTOMERS
from tallylake.streaming.summaries import maintain_summary

TRACKED_FIELDS = (
    "customer_name",
    "sales_region",
    "credit_limit",
    "payment_terms",
    "is_active",
)


def versions(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows from deduplicated customer changes. A null ``state`` marks a delete."""
    state = col("state")
    source_ts = col(VERSION)["time"]
    previous = PreviousValue(struct(state))
    lagged_df = with_running_columns(
        changes, ["customer_id"], [VERSION], before=previous
    )
    transitions_df = lagged_df.filter("NOT state <=> before.state").drop("before")
    return (
        with_running_columns(
            transitions_df,
            by=["customer_id"],
            order=[VERSION],
            version_no=RunningSum(state.isNotNull().cast("int")),
            ended_at=NextValue(source_ts),
        )
        .filter(state.isNotNull())
        .select(
            "customer_id",
            col("version_no").cast("int"),
            "state.*",
            from_epoch_millis(source_ts).alias("valid_from"),
            from_epoch_millis(col("ended_at")).alias("valid_to"),
            isnull("ended_at").alias("is_current"),
        )
    )


def customer_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the history of each customer's tracked fields for point-in-time reporting.

    Late-arriving changes are inserted in source order, and the surrounding versions are recomputed.
    """
    lake = Lakehouse(spark, input_dir, settings)
    state = when(~col("_is_deleted"), struct(*TRACKED_FIELDS))
    changes_df = (
        decode(
            lake.message_stream(CUSTOMERS), CUSTOMERS, ["customer_id", *TRACKED_FIELDS]
        )
        .dropna(subset=["customer_id", "_cdc_ts_ms"])
        .select("customer_id", VERSION, state.alias("state"))
    )
    return maintain_summary(
        lake,
        "customer_history",
        facts=changes_df,
        merge=lambda df: df.distinct(),
        group=["customer_id"],
        summarize=versions,
    )
