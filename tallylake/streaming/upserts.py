"""Stage micro-batches so that a run applies them in at most two passes over the target table."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.lakehouse import Lakehouse
from tallylake.plans.exclusive import table_write_lock
from tallylake.sources import storage
from tallylake.sources.folders import get_staging_dir
from tallylake.sources.keyed_table import PART_COLUMN, Combine, KeyedTable
from tallylake.sources.tables import LOAD_ID_COLUMN, append, read_folders
from tallylake.streaming.batches import BatchHandler


@contextmanager
def gathered(
    lake: Lakehouse, path: str, apply: BatchHandler, first_at_once: bool = True
) -> Iterator[BatchHandler]:
    """Lock a table and yield a handler that stages batches to be applied together on exit.

    A full table scan per batch would make a backfill quadratic. Batches staged by an
    interrupted run are applied by the next run.

    Args:
        path: The target table's path.
        apply: Must be idempotent. Staged rows include a ``load_id`` column identifying their batch.
        first_at_once: Whether to apply the first batch, often the only one, without staging it.
    """
    spark, staging_path = lake.spark, f"{get_staging_dir(path)}/waiting"
    current_run_dirs: list[str] = []
    should_stage = not first_at_once

    def handle_batch(df: DataFrame, load_id: str) -> None:
        nonlocal should_stage
        if should_stage:
            append(df, staging_path, load_id)
            current_run_dirs.append(f"{staging_path}/{LOAD_ID_COLUMN}={load_id}")
        else:
            apply(df, load_id)
        should_stage = True

    with table_write_lock(lake, path):
        yield handle_batch
        staged_dirs = storage.list_entries(spark, staging_path, f"{LOAD_ID_COLUMN}=*")
        pending_dirs = [
            name
            for name in staged_dirs
            if not storage.exists(spark, f"{staging_path}/{name}/_merged")
        ]
        if pending_dirs:
            apply(
                read_folders(spark, staging_path, pending_dirs),
                storage.unique_name("run"),
            )
        for batch_dir in pending_dirs:
            storage.touch(spark, f"{staging_path}/{batch_dir}/_merged")
        for batch_dir in current_run_dirs:
            fs, hadoop_path = storage.resolve_hadoop_path(spark, batch_dir)
            fs.delete(hadoop_path, True)


def staged_upserts(
    lake: Lakehouse, table: KeyedTable, combine: Combine, first_at_once: bool = True
) -> AbstractContextManager[BatchHandler]:
    """Stage upserts with ``gathered``. A large backlog stays partitioned by batch.

    Args:
        combine: Reduces rows to one per key. Must be insensitive to row order and duplicates.
            Preserving the ``_part`` column of a large backlog avoids a join.
    """
    staging_path = f"{get_staging_dir(table.path)}/waiting"

    def upsert(df: DataFrame, load_id: str) -> None:
        partitions_df = None
        if LOAD_ID_COLUMN in df.columns:
            is_large = storage.size(lake.spark, staging_path) > table.full_bytes
            backlog_df = (
                df.withColumnRenamed(LOAD_ID_COLUMN, PART_COLUMN)
                if is_large
                else df.drop(LOAD_ID_COLUMN)
            )
            df = combine(backlog_df)
            if is_large and PART_COLUMN not in df.columns:
                partitions_df = backlog_df.groupBy(*table.key).agg(
                    F.min(PART_COLUMN).alias(PART_COLUMN)
                )
        table.upsert(df, load_id, combine, partitions_df)

    return gathered(lake, table.path, upsert, first_at_once)
