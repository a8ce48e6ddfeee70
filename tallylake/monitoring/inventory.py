"""Lakehouse inventory: row counts per layer and a data dictionary of tables and columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when, zeroifnull

from tallylake.catalog import (
    TableEntry,
    list_input_tables,
    read_existing_tables,
    list_stored_tables,
)
from tallylake.functions.money import percent
from tallylake.gold.build import prepare_gold
from tallylake.gold.catalog import SCHEDULED_MARTS
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df, union_all
from tallylake.settings import DEFAULTS, Settings
from tallylake.silver.tables import ALL_TABLES, VALIDATED_TABLES

# Stored tables included in the dashboard KPIs, in addition to all bronze tables.
_DASHBOARD_TABLES = {
    *(table.name for table in ALL_TABLES),
    *(f"quarantine_{table.source}" for table in VALIDATED_TABLES),
    *(mart.name for mart in SCHEDULED_MARTS),
}


def _count_table_rows(
    spark: SparkSession, tables: Mapping[TableEntry, DataFrame]
) -> DataFrame:
    counts = [
        df.agg(
            lit(entry.layer).alias("layer"),
            lit(entry.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for entry, df in tables.items()
    ]
    empty_df = create_local_df(
        spark, [], "layer string, table_name string, row_count bigint"
    )
    return union_all([empty_df, *counts])


def layer_kpis(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute dashboard KPIs: row counts per layer and the silver validation pass rate."""
    lake = Lakehouse(spark, input_dir, settings)
    prepare_gold(lake, SCHEDULED_MARTS, also=ALL_TABLES)
    entries = [entry for entry in list_input_tables(lake) if entry.layer == "bronze"]
    entries += [
        entry for entry in list_stored_tables(lake) if entry.name in _DASHBOARD_TABLES
    ]

    layer = col("layer")
    row_count = col("row_count")
    layer_counts = {
        name: zeroifnull(F.sum(when(layer == name, row_count)))
        for name in ("bronze", "silver", "quarantine", "gold")
    }
    pass_rate = percent(
        layer_counts["silver"], layer_counts["silver"] + layer_counts["quarantine"]
    )
    return _count_table_rows(spark, read_existing_tables(lake, entries)).agg(
        *(count.alias(f"{name}_rows") for name, count in layer_counts.items()),
        count_if((layer == "gold") & (row_count > 0)).alias("gold_marts"),
        coalesce(pass_rate, lit(100.0)).alias("pass_rate_pct"),
    )


def build_table_catalog(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the columns of every existing table, with the table's layer, location and row count."""
    lake = Lakehouse(spark, input_dir, settings)
    entries = list_input_tables(lake) + (
        [] if lake.is_one_off else list_stored_tables(lake)
    )
    tables = read_existing_tables(lake, entries)
    columns = create_local_df(
        spark,
        [
            (
                layer,
                table,
                storage_format,
                location,
                name,
                ordinal,
                dtype,
                len(df.columns),
            )
            for (layer, table, location, _, storage_format), df in tables.items()
            for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        "layer string, table_name string, storage_format string, location string, "
        "column_name string, ordinal int, data_type string, column_count int",
    )
    return columns.join(_count_table_rows(spark, tables), ["layer", "table_name"])
