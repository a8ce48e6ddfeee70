"""Publish lines from daily subsidiary CSV exports and maintain a typed invoice table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    struct,
    when,
)

from tallylake.concurrency import run_in_parallel
from tallylake.functions.money import to_money
from tallylake.functions.text import csv_fields, plain_decimal
from tallylake.functions.times import iso_text, parse_date, within_utc_days
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import newest_per_key
from tallylake.operators.frames import expand_struct_once
from tallylake.plans.exclusive import table_write_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources import storage
from tallylake.sources.csv_files import read_lines
from tallylake.sources.endpoints import Endpoint, to_json_object, publish
from tallylake.sources.keyed_table import KeyedTable
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.sources.topics import SUBSIDIARY_INVOICES_TOPIC
from tallylake.streaming.batches import BatchHandler, process_available_batches
from tallylake.streaming.upserts import staged_upserts

log = logging.getLogger(__name__)

# CSV export columns, in file order.
EXPORT_COLUMNS = (
    "so_chung_tu",
    "ngay_chung_tu",
    "ngay_hach_toan",
    "dien_giai",
    "ma_kh_ncc",
    "ten_kh_ncc",
    "ma_tai_khoan_no",
    "ma_tai_khoan_co",
    "so_tien",
    "thue_gtgt",
    "ma_tien_te",
    "ty_gia",
    "loai_chung_tu",
    "ma_cty",
    "ten_cty",
    "nguoi_lap",
)
NUMERIC_COLUMNS = ("so_tien", "thue_gtgt", "ty_gia")
DATE_PATTERN = "dd/MM/yyyy"
MALFORMED = "MALFORMED_CSV"

LINES_TABLE = "invoice_csv_lines"
LINE_KEY = ("file_name", "line_no")
INVOICE_KEY = ("company_code", "doc_number")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines after the header, adding their fields and a ``well_formed`` flag."""
    data_lines = lines.filter("line_no > 1 AND line_text <> ''")
    fields = csv_fields(col("line_text"), len(EXPORT_COLUMNS))
    return data_lines.select(
        "*", expand_struct_once(struct(fields.alias("fields")))
    ).selectExpr(
        *lines.columns,
        "fields IS NOT NULL AS well_formed",
        *(f"fields[{index}] AS {name}" for index, name in enumerate(EXPORT_COLUMNS)),
    )


def build_invoice_messages(parsed_lines: DataFrame) -> DataFrame:
    """Build a keyed JSON message per well-formed line, with commonly queried fields as columns."""

    def to_json_field(name: str) -> Column:
        text = col(name)
        if name not in NUMERIC_COLUMNS:
            return text
        return coalesce(
            plain_decimal(text).cast("variant"), text.cast("variant")
        ).alias(name)

    metadata_columns = [
        lit("CSV_EXPORT").alias("_source"),
        col("file_name").alias("_file"),
        lit(SUBSIDIARY_INVOICES_TOPIC).alias("_topic"),
        concat(iso_text("delivered_at"), lit("Z")).alias("_ingested_at"),
    ]
    return parsed_lines.filter("well_formed").select(
        *LINE_KEY,
        concat_ws("_", "ma_cty", "so_chung_tu").alias("message_key"),
        to_json_object([*map(to_json_field, EXPORT_COLUMNS), *metadata_columns]).alias(
            "message_value"
        ),
        "dien_giai",
        "ten_kh_ncc",
        *(plain_decimal(col(name)).alias(name) for name in NUMERIC_COLUMNS),
    )


def invoice_csv_publish(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    export_dir: str | None = None,
    from_day: date | None = None,
    to_day: date | None = None,
    sink: Endpoint | None = None,
) -> DataFrame:
    """Publish each line of the subsidiary exports as a keyed JSON message.

    Malformed lines are written to the quarantine table ``invoice_csv_lines`` with their file
    name and line number.

    Args:
        export_dir: Directory of CSV files to read instead of the ``invoice_csv_lines`` table.
        from_day: First UTC delivery date to publish. Set equal to ``to_day`` for a daily run.
        to_day: Last UTC delivery date to publish, inclusive.
        sink: Message destination. Defaults to the lakehouse outbox.
    """
    lake = Lakehouse(spark, input_dir, settings)
    lines = (
        read_lines(spark, export_dir) if export_dir else lake.text_input(LINES_TABLE)
    )
    lines_in_range = lines.filter(within_utc_days("delivered_at", from_day, to_day))
    parsed_lines = storage.checkpoint(parse_export_lines(lines_in_range))

    malformed_lines = parsed_lines.filter("NOT well_formed").select(*lines.columns)
    quarantine_table = KeyPartitionedTable(spark, lake.path("quarantine", LINES_TABLE))
    messages = storage.checkpoint(build_invoice_messages(parsed_lines))
    key = col("message_key")
    value = col("message_value")
    topic = SUBSIDIARY_INVOICES_TOPIC
    with table_write_lock(lake, quarantine_table.path):
        if count := quarantine_table.append_absent(malformed_lines, LINE_KEY):
            log.warning("%d malformed export lines were set aside", count)
        publish(messages, key, value, topic, sink or lake.outbox(topic))
    return messages


def cast_and_validate_invoices(parsed_lines: DataFrame) -> DataFrame:
    """Cast parsed lines to the invoice schema and set ``_error_type`` on invalid rows."""
    amount = plain_decimal(col("so_tien"))
    rate = plain_decimal(col("ty_gia"))
    posting_date = parse_date(col("ngay_hach_toan"), DATE_PATTERN)
    error_type = (
        when(~col("well_formed"), MALFORMED)
        .when(expr("ma_cty = '' OR so_chung_tu = ''"), "NULL_KEY")
        .when(amount.isNull(), "INVALID_AMOUNT")
        .when(posting_date.isNull(), "INVALID_POSTING_DATE")
    )
    return parsed_lines.select(
        col("ma_cty").alias("company_code"),
        col("so_chung_tu").alias("doc_number"),
        posting_date.alias("posting_date"),
        parse_date(col("ngay_chung_tu"), DATE_PATTERN).alias("document_date"),
        col("ma_kh_ncc").alias("partner_code"),
        col("ma_tai_khoan_no").alias("debit_account"),
        col("ma_tai_khoan_co").alias("credit_account"),
        col("ma_tien_te").alias("currency"),
        amount.alias("amount"),
        plain_decimal(col("thue_gtgt")).alias("tax_amount"),
        rate.alias("exchange_rate"),
        to_money(amount * coalesce(rate, lit(1))).alias("amount_vnd"),
        *LINE_KEY,
        "delivered_at",
        "line_text",
        error_type.alias("_error_type"),
    )


def latest_invoices(invoices: DataFrame) -> DataFrame:
    """Deduplicate invoices to the last delivered line, so corrections replace earlier lines."""
    value_columns = [column for column in invoices.columns if column not in INVOICE_KEY]
    return newest_per_key(
        invoices, INVOICE_KEY, value_columns, struct("delivered_at", *LINE_KEY)
    )


def _get_latest_valid_invoices(invoices: DataFrame) -> DataFrame:
    return latest_invoices(
        invoices.filter("_error_type IS NULL").drop("line_text", "_error_type")
    )


def invoice_table(lake: Lakehouse) -> KeyedTable:
    return KeyedTable(
        lake.spark, lake.path("silver", "silver_subsidiary_invoices"), INVOICE_KEY
    )


def subsidiary_invoices(lake: Lakehouse) -> DataFrame:
    """Read the invoice table. If it isn't loaded, a one-off run derives it from the raw lines."""
    invoices = invoice_table(lake).read()
    if invoices is None:
        read_input = lake.text_input if lake.is_one_off else lake.empty_input
        invoices = _get_latest_valid_invoices(
            cast_and_validate_invoices(parse_export_lines(read_input(LINES_TABLE)))
        )
    return invoices.drop("line_no", "delivered_at")


def delivery_partition_expr(column: str) -> str:
    """Return a SQL expression that partitions lines into 30-day ranges by delivery time."""
    return f"unix_seconds({column}) div (30 * 24 * 3600)"


def rejected_lines_table(lake: Lakehouse) -> KeyPartitionedTable:
    path = lake.path("quarantine", "subsidiary_invoices")
    return KeyPartitionedTable(
        lake.spark, path, delivery_partition_expr("_quarantined_at")
    )


def read_line_stream(lake: Lakehouse) -> DataFrame:
    return lake.for_parsing(lake.input_stream(LINES_TABLE), LINES_TABLE)


@contextmanager
def invoice_loader(lake: Lakehouse) -> Iterator[BatchHandler]:
    """Lock the invoice and quarantine tables and yield a handler that loads batches of lines."""
    with (
        staged_upserts(lake, invoice_table(lake), latest_invoices) as upsert,
        table_write_lock(lake, rejected_lines_table(lake).path),
    ):
        yield partial(_load_lines, lake, upsert)


def _load_lines(
    lake: Lakehouse, upsert: BatchHandler, lines: DataFrame, load: str
) -> None:
    with storage.cached(
        cast_and_validate_invoices(parse_export_lines(lines))
    ) as invoices:
        rejected = invoices.filter("_error_type IS NOT NULL").selectExpr(
            *LINE_KEY, "line_text", "_error_type", "delivered_at AS _quarantined_at"
        )
        writes = [
            lambda: upsert(_get_latest_valid_invoices(invoices), load),
            lambda: rejected_lines_table(lake).append_absent(rejected, LINE_KEY),
        ]
        run_in_parallel(lake.spark, lambda write: write(), writes)


def silver_subsidiary_invoices(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert new lines into the subsidiary invoice table and quarantine invalid lines."""
    lake = Lakehouse(spark, input_dir, settings)
    with invoice_loader(lake) as load_lines:
        process_available_batches(
            lake, "silver_subsidiary_invoices", read_line_stream(lake), load_lines
        )
    return subsidiary_invoices(lake)
