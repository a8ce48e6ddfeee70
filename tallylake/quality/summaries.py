"""Quarantine reports: rejection reasons and resolution status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallylake.functions.money import percent
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import VERSION
from tallylake.operators.frames import union_with_label, union_all
from tallylake.operators.joins import lookup
from tallylake.operators.offsets import WORD, offset_bits
from tallylake.operators.ordered import NextValue, with_running_columns
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.load import prepare_silver
from tallylake.silver.read import quarantine, receipts
from tallylake.silver.tables import (
    VALIDATED_KEY_ONLY_TABLES,
    VALIDATED_TABLES,
    SilverTable,
)
from tallylake.sources.inputs import POSITION_COLUMNS

MILLIS_PER_HOUR = 3_600_000


def count_errors(lake: Lakehouse) -> DataFrame:
    """Count quarantined messages by table and first error. Missing error types become UNKNOWN."""

    def select_error_type(df: DataFrame) -> DataFrame:
        error_type = col("_error_type") if "_error_type" in df.columns else lit(None)
        return df.select(coalesce(error_type, lit("UNKNOWN")).alias("error_type"))

    errors = {
        table.source: select_error_type(quarantine(lake, table))
        for table in VALIDATED_KEY_ONLY_TABLES
    }
    return (
        union_with_label("source_table", errors)
        .groupBy("source_table", "error_type")
        .agg(count("*").alias("error_count"))
    )


def dq_error_breakdown(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the error types within each table and compute their percentage shares."""
    table_window = Window.partitionBy("source_table")
    return count_errors(Lakehouse(spark, input_dir, settings)).withColumns(
        {
            "share_pct": percent(
                col("error_count"), F.sum("error_count").over(table_window)
            ),
            "error_rank": row_number().over(
                table_window.orderBy(desc("error_count"), "error_type")
            ),
        }
    )


def dq_rule_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return error counts and affected tables per rule, always including an ALL total row."""
    counts = count_errors(Lakehouse(spark, input_dir, settings))
    exploded_counts = counts.withColumn(
        "heading", explode(array("error_type", lit("ALL")))
    )
    total_placeholder = spark.range(1).select(lit("ALL").alias("heading"))
    affected_tables = sort_array(collect_set("source_table"))
    return (
        exploded_counts.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("heading")
        .agg(
            zeroifnull(F.sum("error_count")).alias("total_errors"),
            size(collect_set("error_type")).cast("bigint").alias("rules_broken"),
            size(affected_tables).cast("bigint").alias("tables_hit"),
            affected_tables.alias("source_tables"),
        )
        .withColumnRenamed("heading", "error_type")
    )


def get_rejected_changes(lake: Lakehouse, table: SilverTable) -> DataFrame:
    """Return the key, first error and version of each message in a quarantine table."""
    return quarantine(lake, table).selectExpr(
        table.key,
        "_error_type AS error_type",
        f"struct(_cdc_ts_ms AS time, kafka_offset, kafka_partition) AS {VERSION}",
    )


def _get_rejected_key_history(lake: Lakehouse, table: SilverTable) -> DataFrame:
    """Return the quarantined messages along with the accepted messages for the same keys."""
    rejected = get_rejected_changes(lake, table)
    changes = lake.changes(table.topic, table.key).select(
        table.key, VERSION, *POSITION_COLUMNS
    )
    related_changes = lookup(
        changes, rejected.select(table.key).distinct(), table.key, "left_semi"
    )
    outcomes = (
        receipts(lake, table).groupBy(*WORD).pivot("outcome", ["clean", "deletes"])
    )
    accepted = lookup(
        offset_bits(related_changes.distinct()),
        outcomes.max("offset_bits"),
        WORD,
        "inner",
    )
    outcome_sql = """
        CASE WHEN clean & offset_bits <> 0 THEN 'clean'
             WHEN deletes & offset_bits <> 0 THEN 'deletes' END AS outcome
    """
    history = union_all(
        [rejected, accepted.selectExpr(table.key, VERSION, outcome_sql)]
    )
    return history.withColumn("record_key", col(table.key).cast("string")).drop(
        table.key
    )


def quarantine_resolution(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rejected messages later corrected or deleted upstream, with mean time to correction.

    A message is corrected by the next valid change to its key. If there is none, it counts as
    deleted when its key has a later delete. Each message keeps the outcome assigned at load
    time, and messages that haven't been loaded yet are excluded.
    """
    lake = Lakehouse(spark, input_dir, settings)
    prepare_silver(lake, VALIDATED_TABLES)
    histories = {
        table.source: _get_rejected_key_history(lake, table)
        for table in VALIDATED_TABLES
    }
    event_time = col(VERSION)["time"]
    # Null-key messages are never valid, so they can't resolve each other when grouped together.
    with_resolutions = with_running_columns(
        union_with_label("source_table", histories),
        by=["record_key", "source_table"],
        order=[VERSION],
        correction=NextValue(
            when(col("outcome") == "clean", struct(event_time.alias("time")))
        ),
        deletion=NextValue(when(col("outcome") == "deletes", True)),
    )
    is_corrected = isnotnull("correction")
    is_deleted = isnotnull("deletion")
    hours_to_correct = (
        col("correction.time").cast("double") - event_time
    ) / MILLIS_PER_HOUR
    return (
        with_resolutions.filter("error_type IS NOT NULL")
        .groupBy("source_table", "error_type")
        .agg(
            count("*").alias("quarantined"),
            count_if(is_corrected).alias("corrected"),
            count_if(~is_corrected & is_deleted).alias("deleted"),
            count_if(~is_corrected & ~is_deleted).alias("unresolved"),
            avg(hours_to_correct).alias("mean_hours_to_correct"),
        )
    )
