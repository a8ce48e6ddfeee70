"""Ingest raw Kafka messages into append-only bronze tables, with one stream per topic."""

import logging
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import quote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_with_label, union_all
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.endpoints import Endpoint
from tallylake.sources.inputs import MESSAGE_SCHEMA, SHARED_TOPIC_TABLES
from tallylake.sources.topics import SUBSIDIARY_INVOICES_TOPIC, TOPICS

log = logging.getLogger(__name__)

# Opens a topic as a stream with the Kafka columns: key, value, partition, offset, timestamp.
type MessageSource = Callable[[str], DataFrame]

BRONZE_TABLE_BY_TOPIC = {
    **{topic.name: topic.table for topic in TOPICS},
    SUBSIDIARY_INVOICES_TOPIC: "subsidiary_invoices_bronze",
}
DEFAULT_INTERVAL = "30 seconds"

# How long to wait on one streaming query before polling the next.
_POLL_INTERVAL_SECONDS = 1


def bronze_path(bronze_dir: str, topic: str) -> str:
    """Return a topic's bronze table path. Any other job can use ``bronze_dir`` as its input."""
    table = (
        BRONZE_TABLE_BY_TOPIC.get(topic)
        or f"topic_{quote(topic, safe='').replace('%', '+')}_bronze"
    )
    return f"{bronze_dir}/{table}.parquet"


def broker_source(spark: SparkSession, broker: Endpoint) -> MessageSource:
    """Return a source that reads topics from the earliest offset, skipping expired offsets."""
    defaults = {"startingOffsets": "earliest", "failOnDataLoss": "false"}
    return lambda topic: broker.stream(spark, subscribe=topic, **defaults)


def archive_source(lake: Lakehouse) -> tuple[MessageSource, list[str]]:
    """Return a source that replays the input message tables in Kafka format, and their topics."""
    dedicated_tables = {
        topic.name: topic.table for topic in TOPICS if lake.has_input(topic.table)
    }
    tables_by_topic = {topic: [table] for topic, table in dedicated_tables.items()}
    if shared := {
        name: lake.input(name) for name in SHARED_TOPIC_TABLES if lake.has_input(name)
    }:
        topics_df = (
            union_with_label("table_name", shared)
            .select("topic", "table_name")
            .distinct()
        )
        # Safe to collect: one row per topic and table, and each topic gets its own stream anyway.
        for topic, table in topics_df.collect():
            tables_by_topic.setdefault(topic, []).append(table)

    def open_topic(topic: str) -> DataFrame:
        df = union_all(
            lake.input_stream(table) for table in sorted(tables_by_topic[topic])
        )
        if "topic" in df.columns:
            df = df.filter(col("topic").isNull() | (col("topic") == topic))
        return df.selectExpr(
            "kafka_key AS key",
            "raw_payload AS value",
            "kafka_partition AS partition",
            "kafka_offset AS offset",
            "kafka_timestamp AS timestamp",
        )

    return open_topic, sorted(tables_by_topic)


def to_bronze(messages_df: DataFrame) -> DataFrame:
    """Map Kafka messages to the six bronze columns without parsing or filtering them."""
    return messages_df.selectExpr(
        "CAST(key AS STRING) AS kafka_key",
        "CAST(value AS STRING) AS raw_payload",
        "partition AS kafka_partition",
        "offset AS kafka_offset",
        "timestamp AS kafka_timestamp",
        "current_timestamp() AS ingested_at",
    )


def ingest(
    source: MessageSource,
    topics: Iterable[str],
    bronze_dir: str,
    checkpoint_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> dict[str, Exception]:
    """Ingest each topic into its own table, blocking until all streams terminate.

    Each topic has its own checkpoint, so it resumes independently, and its failure does not
    stop the others.

    Args:
        interval: The trigger interval. If None, ingest the available data and stop.

    Returns:
        The exception for each topic that failed to start or failed while running.

    Raises:
        RuntimeError: If no topic starts.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries: dict[str, StreamingQuery] = {}
    failures: dict[str, Exception] = {}
    for topic in topics:
        table_path = bronze_path(bronze_dir, topic)
        try:
            queries[topic] = (
                to_bronze(source(topic))
                .writeStream.queryName(f"{topic} to {table_path}")
                .option("checkpointLocation", bronze_path(checkpoint_dir, topic))
                .trigger(**trigger)
                .start(table_path, format="parquet", outputMode="append")
            )
        except Exception as error:
            log.error("Topic %s did not start: %s", topic, error)
            failures[topic] = error
    if not queries:
        raise RuntimeError(f"No topic could be started: {failures}")
    return failures | _supervise(queries)


def _supervise(queries: Mapping[str, StreamingQuery]) -> dict[str, Exception]:
    """Wait for all queries to end, logging failures as they occur. An interrupt stops them all."""
    active_queries, failures = dict(queries), {}
    try:
        while active_queries:
            for topic, query in list(active_queries.items()):
                try:
                    if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                        del active_queries[topic]
                except StreamingQueryException as error:
                    log.error("Topic %s died: %s", topic, error)
                    failures[topic] = error
                    del active_queries[topic]
    finally:
        for query in active_queries.values():
            query.stop()
    return failures


def bronze_ingest_stream(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay archived messages into one bronze table per topic and return per-partition stats."""
    lake = Lakehouse(spark, input_dir, settings)
    source, topics = archive_source(lake)
    bronze_dir = f"{lake.store_dir}/bronze"
    checkpoint_dir = lake.path("checkpoints", "bronze")
    if failures := ingest(source, topics, bronze_dir, checkpoint_dir, interval=None):
        raise ExceptionGroup(
            f"Topics not landed: {', '.join(failures)}", [*failures.values()]
        )

    reader = spark.read.schema(MESSAGE_SCHEMA)
    bronze_by_topic = {
        topic: reader.parquet(bronze_path(bronze_dir, topic)) for topic in topics
    }
    return (
        union_with_label("topic", bronze_by_topic)
        .groupBy("topic", "kafka_partition")
        .agg(
            count("*").alias("row_count"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            count_if(isnull("raw_payload")).alias("null_payloads"),
            zeroifnull(F.sum(octet_length("raw_payload"))).alias("payload_bytes"),
        )
    )
