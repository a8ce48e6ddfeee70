"""Mirror the current state of the source tables, so that controls need not parse all of bronze."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit

from tallylake.concurrency import run_in_parallel
from tallylake.lakehouse import Lakehouse
from tallylake.operators.changes import VERSION, decode, newest_per_key
from tallylake.operators.frames import union_all
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.topics import TOPICS, Topic
from tallylake.streaming.batches import process_available_batches
from tallylake.streaming.upserts import staged_upserts

MIRRORED_TOPICS = tuple(topic for topic in TOPICS if topic.is_change_stream)


def update_mirror(lake: Lakehouse, topic: Topic) -> None:
    """Upsert a topic's new messages into its mirror, keeping tombstones to reject stale changes."""
    columns = [
        *(name for name in topic.fields if name != topic.key),
        "_is_deleted",
        VERSION,
    ]
    get_latest = partial(newest_per_key, key=[topic.key], columns=columns)
    changes_df = decode(lake.message_stream(topic), topic).filter(isnotnull(topic.key))
    with staged_upserts(lake, lake.mirror(topic), get_latest) as upsert:
        process_available_batches(
            lake,
            f"mirror_{topic.name}",
            changes_df,
            lambda df, load_id: upsert(get_latest(df), load_id),
        )


def source_mirror_load(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the typed, unvalidated mirror of each source table and return its record counts.

    Controls and ledger reports read the mirrors instead of bronze when run with ``from_mirror``.
    """
    lake = Lakehouse(spark, input_dir, settings)

    def load_topic(topic: Topic) -> DataFrame:
        if lake.has_topic(topic):
            update_mirror(lake, topic)
        return lake.mirrored_changes(topic).agg(
            lit(topic.name).alias("topic"),
            count_if(~col("_is_deleted")).alias("current_records"),
            count_if("_is_deleted").alias("deleted_records"),
        )

    return union_all(
        run_in_parallel(
            spark, load_topic, MIRRORED_TOPICS, lake.settings.parallel_tables
        )
    )
