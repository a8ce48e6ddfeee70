"""Incrementally maintain exact summary tables from late or out-of-order facts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import empty_like
from tallylake.sources.batch_keys import BatchKeys
from tallylake.sources.keyed_table import KeyedTable
from tallylake.sources.storage import checkpoint
from tallylake.sources.tables import LOAD_ID_COLUMN
from tallylake.streaming.batches import process_available_batches
from tallylake.streaming.upserts import gathered


def maintain_summary(
    lake: Lakehouse,
    name: str,
    facts: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    group: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Update a summary table from a stream's available facts and return the summary.

    Facts are stored in an append-only table, and groups affected by new facts are recomputed.
    A run reads the stored facts at most twice, regardless of the number of batches. A table is
    used because streaming state would either need a watermark or grow unbounded in executor
    memory.

    Args:
        name: The summary table's name.
        facts: The streaming DataFrame of facts.
        merge: Merges rows that describe the same fact into one. Must be insensitive to row order
            and duplicates.
        group: The key columns used to upsert summary rows.
        summarize: Computes the summary rows for the groups in the given facts.
    """
    fact_log = lake.monthly_log("state", name)
    summary_table = KeyedTable(lake.spark, lake.path("derived", name), group)

    def update_summary(df: DataFrame, load_id: str) -> None:
        affected_df = incoming_df = checkpoint(merge(df.drop(LOAD_ID_COLUMN)))
        fact_log.folders.recover()
        if (stored_df := fact_log.read()) is not None:
            matched_df = BatchKeys(incoming_df, group).rows_in(stored_df)
            affected_df = checkpoint(merge(matched_df.unionByName(incoming_df)))
        summary_table.upsert(summarize(affected_df), load_id)
        fact_log.append(incoming_df)

    with gathered(lake, summary_table.path, update_summary) as handler:
        process_available_batches(
            lake, name, facts, lambda df, load_id: handler(merge(df), load_id)
        )
    summary_df = summary_table.read()
    return summarize(merge(empty_like(facts))) if summary_df is None else summary_df
