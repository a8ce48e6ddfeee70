"""Track whether each document's header and lines arrived together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    unix_micros,
    when,
)

from tallylake.functions.times import MICROS_PER_MINUTE
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import decode
from tallylake.operators.frames import union_all
from tallylake.operators.joins import lookup
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.topics import HEADERS, LINES
from tallylake.streaming.summaries import maintain_summary

ON_TIME_MINUTES = 5

# Identifies a document line, or the document header when gl_id is null.
_DOCUMENT_PART_KEY = ("txn_id", "gl_id")


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the earliest arrival time of each document header and line."""
    return arrivals.groupBy(*_DOCUMENT_PART_KEY).agg(
        F.min("arrived_at").alias("arrived_at")
    )


def completion(arrivals: DataFrame) -> DataFrame:
    """Derive each document's completion state from the first arrivals of its header and lines."""
    is_line = isnotnull("gl_id")
    headers_df = arrivals.filter(~is_line).select(
        "txn_id", col("arrived_at").alias("header_at")
    )
    gap_micros = F.abs(unix_micros("arrived_at") - unix_micros("header_at"))
    is_on_time = is_line & (gap_micros <= ON_TIME_MINUTES * MICROS_PER_MINUTE)
    state = (
        when(isnull("header_at"), "NO_HEADER")
        .when(col("lines_seen") == 0, "NO_LINES")
        .when(col("lines_on_time") == col("lines_seen"), "ON_TIME")
        .otherwise("LATE")
    )
    return (
        lookup(arrivals, headers_df, "txn_id")
        .groupBy("txn_id", "header_at")
        .agg(
            count("gl_id").alias("lines_seen"),
            count_if(is_on_time).alias("lines_on_time"),
        )
        .withColumn("state", state)
    )


def stream_document_completion(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match the header and line streams to report which documents arrived complete and on time."""
    lake = Lakehouse(spark, input_dir, settings)
    headers_df = decode(lake.message_stream(HEADERS), HEADERS, ["txn_id"])
    lines_df = decode(lake.message_stream(LINES), LINES, _DOCUMENT_PART_KEY).filter(
        "gl_id IS NOT NULL"
    )
    arrivals_df = (
        union_all([headers_df, lines_df])
        .filter("NOT _is_deleted AND txn_id IS NOT NULL")
        .select(*_DOCUMENT_PART_KEY, col("kafka_timestamp").alias("arrived_at"))
    )
    return maintain_summary(
        lake,
        "document_completion",
        facts=arrivals_df,
        merge=first_arrivals,
        group=["txn_id"],
        summarize=completion,
    )
