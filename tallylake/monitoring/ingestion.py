"""Bronze ingestion monitoring: Kafka offset gaps and ingestion lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx, try_subtract, unix_millis

from tallylake.functions.times import month_key, utc_date
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_with_label
from tallylake.operators.offsets import find_offset_gaps
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.inputs import SHARED_TOPIC_TABLES
from tallylake.sources.topics import HEADERS, LINES, PAYABLES, RECEIVABLES

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Accuracy for percentile_approx: the rank error is at most group size / accuracy.
_SKETCH_ACCURACY = 10_000


def offset_gap_audit(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List offset ranges missing from bronze, since ingestion does not fail on data loss."""
    lake = Lakehouse(spark, input_dir, settings)
    # The shared tables supply the ``topic`` column, so include them even if they don't exist.
    tables = {name: lake.empty_input(name) for name in SHARED_TOPIC_TABLES}
    tables |= {name: lake.input(name) for name in lake.bronze_names()}
    messages = union_with_label("table_name", tables)
    partition_cols = ["table_name", "topic", "kafka_partition"]
    return find_offset_gaps(messages, partition_cols).selectExpr(
        *partition_cols,
        "before.offset + 1 AS first_missing",
        "after.offset - 1 AS last_missing",
        "after.offset - before.offset - 1 AS missing_count",
        "before.time AS before_time",
        "after.time AS after_time",
    )


def approx_ingest_lag(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate percentiles of source-to-bronze lag per table and month."""
    lake = Lakehouse(spark, input_dir, settings)
    changes = {
        topic.table: lake.changes(topic, topic.key).select("ingested_at", "_cdc_ts_ms")
        for topic in (HEADERS, LINES, RECEIVABLES, PAYABLES)
    }
    lag_ms = try_subtract(unix_millis("ingested_at"), "_cdc_ts_ms")
    quantiles = percentile_approx(
        lag_ms, list(LAG_QUANTILES.values()), _SKETCH_ACCURACY
    )
    return (
        union_with_label("table_name", changes)
        .filter("_cdc_ts_ms IS NOT NULL")
        .groupBy("table_name", month_key(utc_date("ingested_at")).alias("ingest_month"))
        .agg(
            count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
            F.max(lag_ms).alias("max_ms"),
        )
    )
