"""Incremental loads from bronze into the silver and quarantine tables."""

import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from tallylake.concurrency import run_in_parallel
from tallylake.lakehouse import Lakehouse
from tallylake.operators.offsets import message_count, build_offset_bitmaps
from tallylake.plans.exclusive import table_write_lock
from tallylake.silver import transform
from tallylake.silver.tables import ALL_TABLES, SilverTable
from tallylake.sources import storage
from tallylake.sources.inputs import MESSAGE_KEY
from tallylake.sources.keyed_table import KeyedTable
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.streaming.batches import BatchHandler, process_available_batches
from tallylake.streaming.upserts import staged_upserts

log = logging.getLogger(__name__)

# Offsets are per Kafka partition, so a table partition covers about a million offsets from one.
_OFFSET_PARTITION_SQL = "kafka_partition || '-' || shiftright(kafka_offset, 20)"


def silver_table(lake: Lakehouse, table: SilverTable) -> KeyedTable:
    return KeyedTable(
        lake.spark, lake.path("silver", table.name), [table.key], table.partition_by
    )


def quarantine_table(lake: Lakehouse, table: SilverTable) -> KeyPartitionedTable:
    path = lake.path("quarantine", table.source)
    return KeyPartitionedTable(
        lake.spark, path, _OFFSET_PARTITION_SQL, near="kafka_offset"
    )


def receipts_table(lake: Lakehouse, table: SilverTable) -> KeyPartitionedTable:
    """Return the table that records each batch's message outcomes as offset bitmaps."""
    return lake.monthly_log("receipts", table.name)


def load_table(lake: Lakehouse, table: SilverTable) -> None:
    """Load the bronze messages added since the last load. Skip if the bronze table is missing."""
    if not lake.has_topic(table.topic):
        log.warning(
            "%s is skipped: there is no bronze table for %s",
            table.name,
            table.topic.name,
        )
        return
    messages = lake.message_stream(table.topic)
    appenders = [
        partial(writer, lake, table)
        for writer in (_append_to_quarantine, _write_receipts)
    ]
    quarantine = quarantine_table(lake, table)
    source = lake.bronze_table(table.topic)
    is_backfill = silver_table(lake, table).is_new() and lake.spans_batches(source)
    silver_writer = _backfill_writer if is_backfill else _silver_writer
    with silver_writer(lake, table) as upsert, table_write_lock(lake, quarantine.path):
        process_available_batches(
            lake,
            table.name,
            messages,
            partial(_load_batch, lake, table, [upsert, *appenders]),
        )


def load_tables(lake: Lakehouse, tables: Iterable[SilverTable]) -> dict[str, Exception]:
    """Load tables in parallel and return any exceptions, keyed by table name."""
    failures: dict[str, Exception] = {}

    def try_load(table: SilverTable) -> str:
        try:
            load_table(lake, table)
        except Exception as error:
            log.exception("%s failed to load", table.name)
            failures[table.name] = error
            return "failed"
        receipt_partitions = storage.list_entries(
            lake.spark, receipts_table(lake, table).path, "*=*"
        )
        return "ok" if receipt_partitions else "skipped"

    counts = Counter(
        run_in_parallel(lake.spark, try_load, tables, lake.settings.parallel_tables)
    )
    log.info(
        "Silver: %d ok, %d skipped, %d failed",
        counts["ok"],
        counts["skipped"],
        counts["failed"],
    )
    return failures


def load_or_raise(lake: Lakehouse, tables: Iterable[SilverTable]) -> None:
    """Load tables in parallel and raise any failures together once all loads have finished."""
    if failures := load_tables(lake, tables):
        raise ExceptionGroup(
            f"Tables not loaded: {', '.join(failures)}", [*failures.values()]
        )


def prepare_silver(lake: Lakehouse, tables: Iterable[SilverTable]) -> None:
    """Load the given tables into a one-off run's new store so that the run can read them.

    This is a no-op for a persistent store, which is maintained by its own load jobs.
    """
    if lake.is_one_off:
        names = {table.name for table in tables}
        load_or_raise(lake, [table for table in ALL_TABLES if table.name in names])


def _load_batch(
    lake: Lakehouse,
    table: SilverTable,
    writers: Sequence[BatchHandler],
    messages: DataFrame,
    load: str,
) -> None:
    """Validate the messages once and pass them to each writer. All writers are idempotent."""
    # Only quarantined rows need the raw payload, which would double the size of the cached batch.
    validated = transform.validate_lake_messages(
        lake, messages.drop("kafka_key"), table
    ).withColumn("raw_payload", expr("IF(dq_is_clean, NULL, raw_payload)"))
    with storage.cached(validated) as cached_batch:
        run_in_parallel(lake.spark, lambda writer: writer(cached_batch, load), writers)


def update_silver(
    lake: Lakehouse, table: SilverTable, screened: DataFrame, load: str
) -> None:
    """Upsert the messages that passed validation into the silver table."""
    with _silver_writer(lake, table) as upsert:
        upsert(screened, load)


@contextmanager
def _silver_writer(lake: Lakehouse, table: SilverTable) -> Iterator[BatchHandler]:
    merge = partial(transform.merge_versions, key=table.key)
    with staged_upserts(lake, silver_table(lake, table), merge) as upsert:
        yield lambda screened, load: upsert(
            transform.silver_rows(screened, table, lake.now), load
        )


@contextmanager
def _backfill_writer(lake: Lakehouse, table: SilverTable) -> Iterator[BatchHandler]:
    """Stage all batches of an initial load so that rows are merged and written only once.

    Later batches update keys throughout the first batch, which would otherwise be rewritten.
    """
    target = silver_table(lake, table)
    merge = partial(transform.merge_versions, key=table.key)
    with staged_upserts(lake, target, merge, first_at_once=False) as stage_batch:

        def write_batch(screened: DataFrame, load: str) -> None:
            if not target.exists():
                # Create the table first so rows from an interrupted merge aren't duplicated.
                target.upsert(
                    transform.silver_rows(screened.limit(0), table, lake.now), "start"
                )
            stage_batch(transform.to_silver_versions(screened, table, lake.now), load)

        yield write_batch


def _append_to_quarantine(
    lake: Lakehouse, table: SilverTable, screened: DataFrame, load: str
) -> None:
    rejected = transform.quarantine_rows(screened, table)
    quarantine_table(lake, table).append_absent(rejected, MESSAGE_KEY)


def _write_receipts(
    lake: Lakehouse, table: SilverTable, screened: DataFrame, load: str
) -> None:
    """Write offset bitmaps per outcome and log the counts observed during the write."""
    observation = Observation()
    metrics = [
        message_count(col("outcome") == name).alias(name) for name in transform.OUTCOMES
    ]
    receipts = build_offset_bitmaps(screened, ["outcome"]).observe(
        observation, *metrics
    )
    receipts_table(lake, table).append(receipts)
    counts = Counter(observation.get)
    quarantined_count = counts["unreadable"] + counts["rejected"]
    log.info(
        "%s %s: %d in, %d clean, %d quarantined, %d deleted",
        table.name,
        load,
        counts.total(),
        counts["clean"],
        quarantined_count,
        counts["deletes"],
    )
