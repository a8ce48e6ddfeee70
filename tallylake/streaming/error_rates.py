"""Hourly message rejection rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.functions.money import percent
from tallylake.functions.times import utc_hour
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_with_label
from tallylake.operators.offsets import merge_offset_bitmaps, message_count, offset_bits
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.tables import PAYABLES, RECEIVABLES, TRANSACTIONS
from tallylake.silver.transform import validate_lake_messages
from tallylake.sources.inputs import POSITION_COLUMNS
from tallylake.streaming.summaries import maintain_summary

MONITORED_TABLES = (TRANSACTIONS, RECEIVABLES, PAYABLES)

# The hour is the leading key column, so a batch reads only stored hours within its time range.
_HOURLY_GROUP_KEY = ("hour_start", "source_table")


def stream_error_rate_windows(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    alert_pct: float = 5.0
) -> DataFrame:
    """Maintain hourly header and invoice message counts, flagging error rates above ``alert_pct``.

    No watermark is used, because late messages must never be dropped. Each hour tracks its
    offsets in bitmaps, so replayed rows are not double-counted.
    """
    lake = Lakehouse(spark, input_dir, settings)
    validated_by_source = {
        table.source: validate_lake_messages(
            lake, lake.message_stream(table.topic), table
        ).select(
            utc_hour("kafka_timestamp").alias("hour_start"),
            "dq_is_clean",
            *POSITION_COLUMNS
        )
        for table in MONITORED_TABLES
    }

    def compute_hourly_rates(bitmaps_df: DataFrame) -> DataFrame:
        rejected_count = message_count(~col("dq_is_clean"))
        error_rate = percent(rejected_count, message_count())
        return bitmaps_df.groupBy("source_table", "hour_start").agg(
            message_count().alias("messages"),
            rejected_count.alias("rejected"),
            error_rate.alias("error_rate_pct"),
            (error_rate > alert_pct).alias("alert"),
        )

    return maintain_summary(
        lake,
        "hourly_error_rates",
        facts=offset_bits(union_with_label("source_table", validated_by_source)),
        merge=lambda df: merge_offset_bitmaps(df, [*_HOURLY_GROUP_KEY, "dq_is_clean"]),
        group=_HOURLY_GROUP_KEY,
        summarize=compute_hourly_rates,
    )
