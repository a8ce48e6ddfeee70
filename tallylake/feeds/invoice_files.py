"""Load a folder of subsidiary exports into silver and reconcile line counts per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallylake.feeds.invoices import (
    LINE_KEY,
    LINES_TABLE,
    MALFORMED,
    delivery_partition_expr,
    invoice_loader,
    read_line_stream,
    rejected_lines_table,
    subsidiary_invoices,
)
from tallylake.functions.money import total
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df, union_all
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.csv_files import with_line_numbers, read_text_stream
from tallylake.sources.inputs import input_schema
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.sources.storage import cached
from tallylake.streaming.batches import process_available_batches


def landed_lines_table(lake: Lakehouse) -> KeyPartitionedTable:
    """Return the landing table that stores the raw lines of every delivered file."""
    return KeyPartitionedTable(
        lake.spark,
        lake.path("landing", LINES_TABLE),
        delivery_partition_expr("delivered_at"),
    )


def subsidiary_folder_load(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Load new exports into the subsidiary invoice table and return a reconciliation of all files.

    Each line after a file's header is counted as empty, malformed, invalid, replaced by a later
    line for the same invoice, or kept. Malformed and invalid lines are quarantined.

    Args:
        export_dir: Directory of UTF-8 CSV files. If omitted, reads ``invoice_csv_lines``.
    """
    lake = Lakehouse(spark, input_dir, settings).as_lasting()
    if export_dir:
        stream_name = "subsidiary_folder"
        source = read_text_stream(spark, export_dir, lake.batch_limit())
    else:
        stream_name = "subsidiary_lines"
        source = read_line_stream(lake)
    with invoice_loader(lake) as load_invoices:

        def process_batch(batch: DataFrame, load_id: str) -> None:
            with cached(with_line_numbers(batch) if export_dir else batch) as lines:
                landed_lines_table(lake).append_absent(lines, LINE_KEY)
                load_invoices(lines, load_id)

        process_available_batches(lake, stream_name, source, process_batch)
    return _reconcile_files(lake)


def _reconcile_files(lake: Lakehouse) -> DataFrame:
    dfs = [
        create_local_df(
            lake.spark, [], f"{input_schema(LINES_TABLE)}, _error_type string"
        ),
        subsidiary_invoices(lake).select("file_name", "posting_date", "amount_vnd"),
    ]
    if (landed := landed_lines_table(lake).read()) is not None:
        dfs.append(landed)
    if (rejected := rejected_lines_table(lake).read()) is not None:
        dfs.append(rejected.select("file_name", "_error_type"))

    is_data_line = col("line_no") > 1
    error_type = col("_error_type")
    data_count = count_if(is_data_line)
    empty_count = count_if(is_data_line & (col("line_text") == ""))
    invoice_count = count("posting_date")
    return (
        union_all(dfs)
        .groupBy("file_name")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            data_count.alias("data_lines"),
            empty_count.alias("empty_lines"),
            count_if(error_type == MALFORMED).alias("malformed_lines"),
            count_if(error_type != MALFORMED).alias("invalid_lines"),
            (data_count - empty_count - count(error_type) - invoice_count).alias(
                "replaced_lines"
            ),
            invoice_count.alias("kept_lines"),
            total("amount_vnd").alias("kept_amount_vnd"),
            F.min("posting_date").alias("first_posting_date"),
            F.max("posting_date").alias("last_posting_date"),
        )
    )
