"""Upserts into a Parquet table by dynamic partition overwrite."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, row_number

from tallylake.functions.mappings import translate
from tallylake.operators.frames import union_all
from tallylake.operators.joins import lookup
from tallylake.sources import storage, tables
from tallylake.sources.batch_keys import BatchKeys
from tallylake.sources.folders import Folders
from tallylake.sources.tables import LOAD_ID_COLUMN

# Identifies which part of a large load a key belongs to.
PART_COLUMN = "_part"

type Combine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table that supports upserts by key.

    Each partition is split into subpartitions of bounded size, named after the load that created
    them. New keys go to their partition's smallest subpartition until it is full. Updating a key
    therefore rewrites one subpartition regardless of partition size, and the subpartition count
    scales with table size rather than the number of loads. Later loads may add columns.

    Attributes:
        key: Upsert key columns. Matching is null-safe, and a key may have multiple rows.
        partition_by: Partition columns and their types.
        full_bytes: Size at which a subpartition stops accepting new keys.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    partition_by: Mapping[str, str] = field(default_factory=dict)
    full_bytes: int = 64 * 1024 * 1024

    @property
    def folders(self) -> Folders:
        return Folders(self.spark, self.path, [*self.partition_by, LOAD_ID_COLUMN])

    def exists(self) -> bool:
        """Return whether any load has completed, even an empty one."""
        return storage.exists(self.spark, f"{self.path}/_loads")

    def is_new(self) -> bool:
        """Return whether the table has never contained any rows."""
        return not (
            self.exists() and storage.count_entries(self.spark, self.path, "*=*")
        )

    def read(self) -> DataFrame | None:
        """Read the table, or return None if it has never contained any rows."""
        stored_df = self._stored()
        return None if stored_df is None else stored_df.drop(LOAD_ID_COLUMN)

    def upsert(
        self,
        changes_df: DataFrame,
        load_id: str,
        combine: Combine | None = None,
        parts: DataFrame | None = None,
    ) -> None:
        """Upsert a batch of changes exactly once.

        An interrupted load is completed by the next call, and replaying a completed load is a
        no-op.

        Args:
            changes_df: Rows to upsert, in the form to store if their keys are new.
            load_id: Identifier for this load. Must be stable across retries.
            combine: Takes the union of the changes and the stored rows with matching keys, and
                returns the rows to keep. By default, the changes replace those stored rows.
            parts: Maps each key to a ``_part``, for loads too large to rewrite as a single unit.
                Not needed if the changes already have that column and ``combine`` preserves it.
        """
        self.folders.recover()
        if self.folders.is_done(load_id):
            return
        if (stored_df := self._stored()) is None:
            initial_df = self._housed(
                changes_df.withColumn(LOAD_ID_COLUMN, lit(None)), load_id, parts
            )
            has_parts = parts is not None or PART_COLUMN in changes_df.columns
            rebalance_columns = (
                self.folders.columns if has_parts else list(self.partition_by)
            )
            rebalanced_df = (
                initial_df.hint("rebalance", *rebalance_columns)
                if rebalance_columns
                else initial_df
            )
            tables.write_partitions(rebalanced_df, self.path, self.folders.columns)
            self.folders.mark_done(load_id)
            return

        changes_df = storage.checkpoint(changes_df)
        batch_keys = BatchKeys(changes_df, self.key)
        join_keys = list(dict.fromkeys([*self.key, *self.partition_by]))
        # Rows with this load ID can only be left over from an incomplete initial load.
        committed_df = stored_df.filter(col(LOAD_ID_COLUMN) != load_id)
        locations_df = storage.checkpoint(
            batch_keys.rows_in(
                committed_df.select(*join_keys, LOAD_ID_COLUMN)
            ).distinct()
        )
        affected_subpartitions = self._affected(locations_df, changes_df, load_id)
        affected_df = tables.read_folders(
            self.spark, self.path, [row.folder for row in affected_subpartitions]
        )

        if combine:
            changes_df = combine(
                union_all(
                    [changes_df, batch_keys.rows_in(affected_df).drop(LOAD_ID_COLUMN)]
                )
            )
        upserts_df = lookup(changes_df, locations_df, join_keys, match_nulls=True)
        upserts_df = self._housed(
            upserts_df,
            load_id,
            parts,
            [row for row in affected_subpartitions if row.has_room],
        )
        self.folders.rewrite(
            affected_subpartitions,
            union_all([batch_keys.other_rows_in(affected_df), upserts_df]),
            load_id,
        )

    def _stored(self) -> DataFrame | None:
        return None if self.is_new() else tables.read_table(self.spark, self.path)

    def _partition(self) -> Column:
        return concat_ws("/", lit("partition"), *self.partition_by)

    def _affected(
        self, locations_df: DataFrame, changes_df: DataFrame, load_id: str
    ) -> list[Row]:
        """Return the subpartitions to rewrite.

        These are the ones containing a changed key, plus the smallest one in each changed
        partition unless it is full.
        """
        size_window = Window.partitionBy("partition").orderBy("bytes", LOAD_ID_COLUMN)
        accepts_new_keys = (row_number().over(size_window) == 1) & (
            col("bytes") < self.full_bytes
        )
        sizes_df = self.folders.sizes().filter(col(LOAD_ID_COLUMN) != load_id)
        sizes_df = sizes_df.withColumn("partition", self._partition()).withColumn(
            "has_room", accepts_new_keys
        )
        targets_df = union_all([locations_df, changes_df.select(*self.partition_by)])
        targets_df = targets_df.select(
            self._partition().alias("wanted"), col(LOAD_ID_COLUMN).alias("home")
        )
        join_condition = expr(
            f"partition = wanted AND nvl(home = {LOAD_ID_COLUMN}, has_room)"
        )
        return sizes_df.join(
            targets_df.distinct(), join_condition, "left_semi"
        ).collect()

    def _housed(
        self,
        df: DataFrame,
        load_id: str,
        parts: DataFrame | None,
        open_subpartitions: Sequence[Row] = (),
    ) -> DataFrame:
        """Route unassigned rows to a subpartition with capacity, or to a new one for this load."""
        subpartition_id = lit(load_id)
        if parts is not None:
            df = lookup(df, parts, self.key, match_nulls=True)
        if PART_COLUMN in df.columns:
            subpartition_id = concat_ws("-", subpartition_id, PART_COLUMN)
        elif open_subpartitions:
            load_id_by_partition = {
                row.partition: row[LOAD_ID_COLUMN] for row in open_subpartitions
            }
            subpartition_id = translate(
                self._partition(), load_id_by_partition, load_id
            )
        return df.withColumn(
            LOAD_ID_COLUMN, coalesce(LOAD_ID_COLUMN, subpartition_id)
        ).drop(PART_COLUMN)
