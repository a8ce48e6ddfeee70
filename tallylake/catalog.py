"""Catalog for looking up lakehouse tables by name across all layers."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallylake.concurrency import run_in_parallel
from tallylake.gold.build import compute_mart, read_mart
from tallylake.gold.catalog import ALL_MARTS
from tallylake.lakehouse import Lakehouse
from tallylake.silver.read import all_rows, quarantine
from tallylake.silver.tables import ALL_TABLES
from tallylake.sources import storage
from tallylake.sources.inputs import SOURCE_SCHEMAS
from tallylake.sources.keyed_table import KeyedTable
from tallylake.sources.tables import read_rows, read_table

type Reader = Callable[[], DataFrame | None]

# User-facing layers of the store, mapped to their table name prefixes.
_NAME_PREFIXES = {
    "silver": "",
    "quarantine": "quarantine_",
    "gold": "",
    "derived": "",
    "logs": "",
}


class TableEntry(NamedTuple):
    """A catalog entry. ``read`` returns None if the table doesn't exist yet."""

    layer: str
    name: str
    location: str | None
    read: Reader
    format: str = "parquet"


def list_input_tables(lake: Lakehouse) -> list[TableEntry]:
    """List the existing bronze tables and all source tables."""

    def build_entry(layer: str, name: str) -> TableEntry:
        if source := lake.settings.sources.get(name):
            # Connector options may contain passwords, so don't expose them as the location.
            return TableEntry(
                layer, name, None, partial(lake.input, name), source.format
            )
        path = lake.input_path(name)
        return TableEntry(layer, name, path, partial(read_table, lake.spark, path))

    layers = {"bronze": lake.bronze_names(), "source": SOURCE_SCHEMAS}
    return [
        build_entry(layer, name) for layer, names in layers.items() for name in names
    ]


def list_stored_tables(lake: Lakehouse) -> list[TableEntry]:
    """List the user-facing tables in the store."""
    return [
        TableEntry(
            layer,
            prefix + name,
            lake.path(layer, name),
            partial(_read_table, lake, layer, name),
        )
        for layer, prefix in _NAME_PREFIXES.items()
        for name in sorted(
            storage.list_entries(lake.spark, f"{lake.store_dir}/{layer}", "[!_]*")
        )
    ]


def _read_table(lake: Lakehouse, layer: str, name: str) -> DataFrame | None:
    table = KeyedTable(lake.spark, lake.path(layer, name), key=())
    return table.read() if table.exists() else read_rows(lake.spark, table.path)


def read_existing_tables(
    lake: Lakehouse, entries: Iterable[TableEntry]
) -> dict[TableEntry, DataFrame]:
    """Read the given tables in parallel, skipping missing ones. Other read errors propagate."""
    entries = list(entries)
    dfs = run_in_parallel(lake.spark, lambda entry: entry.read(), entries)
    return {entry: df for entry, df in zip(entries, dfs, strict=True) if df is not None}


def get_table_readers(lake: Lakehouse) -> dict[str, Reader]:
    """Return a reader for each queryable table, keyed by table name.

    In a one-off run the silver, quarantine and gold tables are views over bronze.
    """
    entries = list_input_tables(lake) + (
        [] if lake.is_one_off else list_stored_tables(lake)
    )
    readers = {entry.name: entry.read for entry in entries}
    for table in ALL_TABLES:
        readers[table.name] = partial(all_rows, lake, table)
        readers[f"quarantine_{table.source}"] = partial(quarantine, lake, table)
    for mart in ALL_MARTS:
        readers[mart.name] = partial(
            compute_mart if lake.is_one_off else read_mart, lake, mart
        )
    return readers
