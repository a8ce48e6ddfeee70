"""Append-only tables partitioned by key, so that each batch scans only a fraction of the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit

from tallylake.operators.frames import deduplicate_by_key
from tallylake.sources import storage, tables
from tallylake.sources.batch_keys import BatchKeys
from tallylake.sources.folders import Folders
from tallylake.sources.tables import KEY_PARTITION_COLUMN

# A batch that spans more partitions than this reads them in full, without range filters.
_MAX_RANGES = 64


@dataclass(frozen=True)
class KeyPartitionedTable:
    """A single-writer table partitioned by an expression over its keys.

    Attributes:
        slice_by: SQL expression for a row's partition value (letters, digits and dashes). Rows
            that are looked up together, including all rows of a key, should share a partition.
        near: Integer column used for range filters. It must be determined by the key and
            increase across loads.
        max_files: Compaction runs when an append leaves a partition with more files than this.
    """

    spark: SparkSession
    path: str
    slice_by: str = "'all'"
    near: str | None = None
    max_files: int = 32

    @property
    def folders(self) -> Folders:
        return Folders(self.spark, self.path, [KEY_PARTITION_COLUMN])

    def read(self) -> DataFrame | None:
        """Read the table, or return None if nothing has been appended."""
        return tables.read_rows(self.spark, self.path)

    def rows_near(self, batch_df: DataFrame) -> DataFrame | None:
        """Return stored rows in the batch's range per partition, or None if all partitions are new."""
        if not storage.exists(self.spark, self.path):
            return None
        self.folders.recover()
        range_column = col(self.near) if self.near else lit(0)
        bounds = (
            batch_df.groupBy(self._slice())
            .agg(F.min(range_column), F.max(range_column))
            .collect()
        )
        bounds = [
            row for row in bounds if storage.exists(self.spark, self._folder(row[0]))
        ]
        if not bounds:
            return None
        stored_df = tables.read_folders(
            self.spark,
            self.path,
            [f"{KEY_PARTITION_COLUMN}={row[0]}" for row in bounds],
        )
        if len(bounds) <= _MAX_RANGES:
            predicates = (
                (col(KEY_PARTITION_COLUMN) == name) & range_column.between(low, high)
                for name, low, high in bounds
            )
            stored_df = stored_df.filter(reduce(or_, predicates, range_column.isNull()))
        return stored_df.drop(KEY_PARTITION_COLUMN)

    def append(self, df: DataFrame) -> int:
        """Append rows and return the number written."""
        self.folders.recover()
        observation = Observation()
        partitioned_df = df.withColumn(KEY_PARTITION_COLUMN, self._slice()).hint(
            "rebalance", KEY_PARTITION_COLUMN
        )
        metrics = (
            count("*").alias("rows"),
            collect_set(KEY_PARTITION_COLUMN).alias("slices"),
        )
        tables.append_files(
            partitioned_df.observe(observation, *metrics),
            self.path,
            [KEY_PARTITION_COLUMN],
        )
        written_dirs = map(self._folder, observation.get.get("slices") or ())
        if any(
            storage.count_entries(self.spark, partition_dir) > self.max_files
            for partition_dir in written_dirs
        ):
            self.folders.compact()
        return observation.get.get("rows") or 0

    def append_absent(self, df: DataFrame, key: Sequence[str]) -> int:
        """Append one row per key not already in the table, making replays idempotent.

        Keys must not be null, and rows with the same key must be interchangeable.
        """
        new_df = deduplicate_by_key(df, key)
        if (stored_df := self.rows_near(df)) is not None:
            existing_keys_df = BatchKeys(df, key).rows_in(stored_df.select(*key))
            new_df = new_df.join(existing_keys_df, list(key), "left_anti").select(
                *df.columns
            )
        return self.append(new_df)

    def _slice(self) -> Column:
        return expr(f"coalesce(CAST({self.slice_by} AS STRING), 'none')")

    def _folder(self, partition_value: str) -> str:
        return f"{self.path}/{KEY_PARTITION_COLUMN}={partition_value}"
