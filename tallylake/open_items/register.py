"""Insert-only invoice register that keeps the earliest record for each invoice number."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, min_by, struct

from tallylake.functions.times import within_utc_days
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import decode
from tallylake.operators.frames import empty_like
from tallylake.operators.offsets import message_count, build_offset_bitmaps
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.inputs import POSITION_COLUMNS
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.sources.storage import cached, unique_name
from tallylake.sources.topics import RECEIVABLES
from tallylake.streaming.batches import process_available_batches
from tallylake.streaming.upserts import gathered

log = logging.getLogger(__name__)

REGISTERED_FIELDS = (
    "invoice_no",
    "ar_id",
    "customer_id",
    "invoice_date",
    "due_date",
    "amount",
    "currency",
    "status",
)

_ARRIVAL_ORDER = ("kafka_timestamp", "kafka_offset", "kafka_partition")

# Deduplicate on the invoice number, falling back to Kafka partition and offset when it is null.
_DEDUP_KEY_SQL = "coalesce('number ' || invoice_no, 'message ' || kafka_partition || ' ' || kafka_offset)"


class RegisterCounts(NamedTuple):
    """Counts of distinct messages inserted into the register or skipped."""

    inserted: int
    skipped: int


def filter_candidates(changes: DataFrame) -> DataFrame:
    """Filter decoded changes to inserts and snapshot rows, and add the deduplication key."""
    inserts = changes.filter("NOT _is_deleted AND _cdc_op IN ('c', 'r')")
    return inserts.select(
        expr(_DEDUP_KEY_SQL).alias("_slot"), *_ARRIVAL_ORDER, *REGISTERED_FIELDS
    )


def register_invoices(
    candidates: DataFrame, register: KeyPartitionedTable
) -> RegisterCounts:
    """Insert the earliest candidate for each invoice number not already in the register."""
    earliest = min_by(
        struct(*POSITION_COLUMNS, *REGISTERED_FIELDS), struct(*_ARRIVAL_ORDER)
    )
    with cached(candidates) as cached_df:
        (candidate_count,) = (
            build_offset_bitmaps(cached_df, []).agg(message_count()).first()
        )
        deduped = (
            cached_df.groupBy("_slot")
            .agg(earliest.alias("first"))
            .select("first.*", "_slot")
        )
        inserted = register.append_absent(deduped, ["_slot"])
    log.info(
        "Invoice register: %d inserted, %d skipped",
        inserted,
        candidate_count - inserted,
    )
    return RegisterCounts(inserted, candidate_count - inserted)


def receivables_insert_if_absent(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    from_day: date | None = None,
    to_day: date | None = None,
) -> DataFrame:
    """Load new customer invoices into the register, skipping existing invoice numbers.

    Reads incrementally from the previous run unless a date range is given.

    Args:
        from_day: First broker arrival date to load (UTC). Date ranges may overlap between runs.
        to_day: Last broker arrival date to load (UTC).
    """
    lake = Lakehouse(spark, input_dir, settings)
    register = KeyPartitionedTable(spark, lake.path("derived", "receivables_register"))

    def write_batch(candidates: DataFrame, load_id: str) -> None:
        register_invoices(candidates, register)

    # Buffer all batches before writing, since the earliest record may be in any of them.
    with gathered(lake, register.path, write_batch, first_at_once=False) as add_batch:
        if from_day or to_day or not lake.has_topic(RECEIVABLES):
            in_date_range = within_utc_days("kafka_timestamp", from_day, to_day)
            changes = lake.changes(RECEIVABLES, *REGISTERED_FIELDS).filter(
                in_date_range
            )
            add_batch(filter_candidates(changes), unique_name("days"))
        else:
            changes = decode(
                lake.message_stream(RECEIVABLES), RECEIVABLES, REGISTERED_FIELDS
            )
            process_available_batches(
                lake, "receivables_register", filter_candidates(changes), add_batch
            )
    df = register.read()
    return (empty_like(changes) if df is None else df).select(
        *POSITION_COLUMNS, *REGISTERED_FIELDS
    )
