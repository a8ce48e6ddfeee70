"""Maintain a deduplicated change log and current account totals from the ledger's CDC stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallylake.functions.accounting import is_credit, is_debit, local_amount
from tallylake.functions.money import total
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import VERSION, decode, is_parseable, newest_per_key
from tallylake.operators.frames import empty_like
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources import storage
from tallylake.sources.batch_keys import BatchKeys
from tallylake.sources.keyed_table import KeyedTable
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.sources.topics import LINES
from tallylake.streaming.batches import process_available_batches

_GROUP_KEY = ("account_id", "cost_center")
_LINE_STATE_COLUMNS = (*_GROUP_KEY, "debit_credit", "value", "_is_deleted", VERSION)

# Partition expressions for the change log and line state. A late message scans only its partition.
_WEEK_PARTITION_SQL = "_cdc_ts_ms div (7 * 24 * 3600 * 1000)"
_ID_PARTITION_SQL = "shiftright(gl_id, 16)"


def stream_drop_redeliveries(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log each ledger change exactly once, regardless of how often or how late it is redelivered.

    The log doubles as the deduplication state. A duplicate has the same source timestamp as its
    original, so a batch is checked only against its own timestamp range in each weekly partition.
    """
    lake = Lakehouse(spark, input_dir, settings)
    fields = ("gl_id", "txn_id", "amount")
    changes_df = (
        decode(lake.message_stream(LINES), LINES, fields)
        .filter(is_parseable())
        .selectExpr(
            "sha2(raw_payload, 256) AS payload_sha256", *fields, "_cdc_op", "_cdc_ts_ms"
        )
    )
    change_log = KeyPartitionedTable(
        spark,
        lake.path("derived", "ledger_change_log"),
        _WEEK_PARTITION_SQL,
        "_cdc_ts_ms",
    )

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        with storage.cached(batch_df) as incoming_df:
            change_log.append_absent(incoming_df, ["payload_sha256"])

    process_available_batches(lake, "ledger_change_log", changes_df, load_batch)
    logged_df = change_log.read()
    return empty_like(changes_df) if logged_df is None else logged_df


def _get_latest_lines(changes_df: DataFrame) -> DataFrame:
    return newest_per_key(changes_df, ["gl_id"], _LINE_STATE_COLUMNS)


def _compute_contributions(lines_df: DataFrame, sign: int) -> DataFrame:
    """Return each line's contribution to its group's totals, or its retraction if sign is -1."""
    signed_value = col("value") * sign
    return lines_df.filter("NOT _is_deleted").select(
        *_GROUP_KEY,
        lit(sign).alias("line_count"),
        when(is_debit(), signed_value).alias("debit_vnd"),
        when(is_credit(), signed_value).alias("credit_vnd"),
    )


def _sum_contributions(contributions_df: DataFrame) -> DataFrame:
    return contributions_df.groupBy(*_GROUP_KEY).agg(
        F.sum("line_count").alias("line_count"),
        total("debit_vnd").alias("debit_vnd"),
        total("credit_vnd").alias("credit_vnd"),
    )


def compute_deltas(stored_df: DataFrame | None, incoming_df: DataFrame) -> DataFrame:
    """Compute the change in each group's totals from merging incoming lines with stored ones."""
    if stored_df is None:
        return _sum_contributions(_compute_contributions(incoming_df, 1))
    merged_df = _get_latest_lines(stored_df.unionByName(incoming_df))
    return _sum_contributions(
        _compute_contributions(merged_df, 1).unionByName(
            _compute_contributions(stored_df, -1)
        )
    )


def stream_account_totals(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update totals per account and cost center, retracting superseded values.

    Line versions are append-only, and each batch reads only the ranges that cover its IDs.
    """
    lake = Lakehouse(spark, input_dir, settings)
    fields = ["gl_id", *_GROUP_KEY, "debit_credit", "amount", "amount_vnd"]
    changes_df = (
        decode(lake.message_stream(LINES), LINES, fields)
        .filter("gl_id IS NOT NULL")
        .withColumn("value", local_amount())
        .select("gl_id", *_LINE_STATE_COLUMNS)
    )
    lines_table = KeyPartitionedTable(
        spark, lake.path("state", "account_totals"), _ID_PARTITION_SQL, near="gl_id"
    )
    totals_table = KeyedTable(spark, lake.path("derived", "account_totals"), _GROUP_KEY)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        incoming_df = storage.checkpoint(_get_latest_lines(batch_df))
        stored_df = None
        if (candidates_df := lines_table.rows_near(incoming_df)) is not None:
            stored_df = storage.checkpoint(
                _get_latest_lines(
                    BatchKeys(incoming_df, ["gl_id"]).rows_in(candidates_df)
                )
            )
        # Write the totals first, so a replay can still compute the deltas from the old lines.
        totals_table.upsert(
            compute_deltas(stored_df, incoming_df),
            load_id,
            combine=lambda df: _sum_contributions(df).filter("line_count > 0"),
        )
        lines_table.append(incoming_df)

    process_available_batches(lake, "account_totals", changes_df, load_batch)
    totals_df = totals_table.read()
    return (
        compute_deltas(None, empty_like(changes_df)) if totals_df is None else totals_df
    )
