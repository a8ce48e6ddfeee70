"""Table paths and input readers for a lakehouse."""

import logging
from dataclasses import replace
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.operators.changes import current_records, decode
from tallylake.operators.frames import create_local_df
from tallylake.settings import DEFAULTS, Settings, in_effect
from tallylake.sources import storage
from tallylake.sources.endpoints import Endpoint
from tallylake.sources.inputs import input_schema
from tallylake.sources.keyed_table import KeyedTable
from tallylake.sources.sliced_table import KeyPartitionedTable
from tallylake.sources.spreading import spread
from tallylake.sources.topics import Topic

log = logging.getLogger(__name__)


class Lakehouse:
    """Job context holding the input directory, the output store and the run timestamp.

    Input tables are read from ``<input_dir>/<name>.parquet`` (a file or a directory), unless the
    settings configure another source. Output tables are written to ``<store_dir>/<layer>/<name>``.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.input_dir = str(input_dir).rstrip("/")
        if not storage.exists(spark, self.input_dir):
            raise FileNotFoundError(f"There is no input folder {self.input_dir}")
        self.settings = in_effect(settings)
        self.now = self.settings.now
        self.today = self.now.date()
        self.is_one_off = self.settings.store_dir is None
        self._run_name = storage.unique_name("store")

    @cached_property
    def store_dir(self) -> str:
        """The persistent store path, or a new directory on shared storage for a one-off run."""
        if not self.is_one_off:
            return str(self.settings.store_dir).rstrip("/")
        run_dir = f"{storage.get_shared_dir(self.spark)}/{self._run_name}"
        log.info("No store given; this run keeps its tables in %s", run_dir)
        return run_dir

    def as_lasting(self) -> "Lakehouse":
        """Return a copy that treats even a one-off store as persistent: missing tables are empty."""
        settings = replace(self.settings, store_dir=self.store_dir, clock=self.now)
        return Lakehouse(self.spark, self.input_dir, settings)

    def path(self, layer: str, name: str) -> str:
        """Return the directory of a stored table."""
        return f"{self.store_dir}/{layer}/{name}"

    def monthly_log(self, layer: str, name: str) -> KeyPartitionedTable:
        """Return an append-only, single-writer table partitioned by run month."""
        return KeyPartitionedTable(
            self.spark, self.path(layer, name), f"'{self.today:%Y-%m}'"
        )

    def outbox(self, topic: str) -> Endpoint:
        """Return the fallback Parquet sink for a topic, used when no broker is configured."""
        return Endpoint("parquet", {"path": self.path("outbox", topic)})

    def input_path(self, name: str) -> str:
        return f"{self.input_dir}/{name}.parquet"

    def has_input(self, name: str) -> bool:
        return name in self.settings.sources or storage.exists(
            self.spark, self.input_path(name)
        )

    def input(self, name: str) -> DataFrame:
        """Read a full input table."""
        if source := self.settings.sources.get(name):
            return _cast_to_schema(source.read(self.spark), name)
        return self.spark.read.schema(input_schema(name)).parquet(self.input_path(name))

    def text_input(self, name: str) -> DataFrame:
        """Read a full input table, partitioned for parallel parsing."""
        return self.for_parsing(self.input(name), name)

    def for_parsing(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition batch or streaming input as needed to parallelize parsing across cores."""
        if name in self.settings.sources:
            return df
        batch_bytes = self.settings.max_batch_bytes if df.isStreaming else None
        return spread(df, self.input_path(name), batch_bytes)

    def empty_input(self, name: str) -> DataFrame:
        """Return an empty input DataFrame, which can be used to derive a job's output schema."""
        return create_local_df(self.spark, [], input_schema(name))

    def batch_limit(self) -> dict[str, int]:
        """Return the file source options that limit micro-batches to the configured size."""
        if self.settings.max_batch_files:
            return {"maxFilesPerTrigger": self.settings.max_batch_files}
        return {"maxBytesPerTrigger": self.settings.max_batch_bytes}

    def spans_batches(self, name: str) -> bool:
        """Return whether an input table is known to exceed the micro-batch file or byte limit."""
        if name in self.settings.sources:
            return False
        sizes = (
            size
            for _, size in storage.iter_data_files(self.spark, self.input_path(name))
        )
        if self.settings.max_batch_files:
            return any(
                count > self.settings.max_batch_files
                for count, _ in enumerate(sizes, 1)
            )
        return any(total > self.settings.max_batch_bytes for total in accumulate(sizes))

    def input_stream(self, name: str) -> DataFrame:
        """Read an input table as a stream, in micro-batches of the configured size."""
        if source := self.settings.sources.get(name):
            return _cast_to_schema(source.stream(self.spark), name)
        reader = self.spark.readStream.schema(input_schema(name)).options(
            **self.batch_limit()
        )
        path = self.input_path(name)
        if storage.is_file(self.spark, path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{self.input_dir}/{{{name}.parquet}}"
        return reader.parquet(path)

    def bronze_names(self) -> list[str]:
        """List the names of the bronze input tables."""
        files = storage.list_entries(self.spark, self.input_dir, "*_bronze.parquet")
        names = {
            *(file.removesuffix(".parquet") for file in files),
            *self.settings.sources,
        }
        return sorted(name for name in names if name.endswith("_bronze"))

    def bronze_table(self, topic: Topic) -> str:
        """Return the name of a topic's dedicated bronze table, falling back to its shared table."""
        if topic.shared_table and not self.has_input(topic.table):
            return topic.shared_table
        return topic.table

    def has_topic(self, topic: Topic) -> bool:
        """Return whether a bronze table exists for the topic."""
        return self.has_input(self.bronze_table(topic))

    def messages(self, topic: Topic) -> DataFrame:
        """Read a topic's bronze rows, including duplicates. Empty if its table doesn't exist yet."""
        if not self.has_topic(topic):
            log.warning(
                "There is no bronze table for %s in %s", topic.name, self.input_dir
            )
            return self.empty_input(topic.table)
        table = self.bronze_table(topic)
        return self.for_parsing(_filter_by_topic(self.input(table), topic), table)

    def message_stream(self, topic: Topic) -> DataFrame:
        """Read a topic's bronze rows as a stream."""
        table = self.bronze_table(topic)
        return self.for_parsing(
            _filter_by_topic(self.input_stream(table), topic), table
        )

    def changes(self, topic: Topic, *fields: str) -> DataFrame:
        """Decode all of a topic's change events, extracting the given fields (all by default)."""
        return decode(self.messages(topic), topic, fields)

    def current(self, topic: Topic, *fields: str) -> DataFrame:
        """Return the key and given fields of the current source records, including invalid ones."""
        if not self.settings.from_mirror:
            return current_records(
                self.changes(topic, topic.key, *fields), topic.key, fields
            )
        if not storage.exists(self.spark, f"{self.store_dir}/mirror"):
            raise FileNotFoundError(
                f"{self.store_dir} has no mirror; run source_mirror_load first"
            )
        return (
            self.mirrored_changes(topic)
            .filter("NOT _is_deleted")
            .select(topic.key, *fields)
        )

    def mirror(self, topic: Topic) -> KeyedTable:
        """Return a topic's mirror table, which stores the latest change event per key."""
        return KeyedTable(self.spark, self.path("mirror", topic.name), [topic.key])

    def mirrored_changes(self, topic: Topic) -> DataFrame:
        """Read a topic's mirror table, including delete events."""
        df = self.mirror(topic).read()
        return decode(self.empty_input(topic.table), topic) if df is None else df


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    schema = StructType.fromDDL(input_schema(name))
    return df.select(
        *(F.col(col.name).cast(col.dataType).alias(col.name) for col in schema)
    )


def _filter_by_topic(df: DataFrame, topic: Topic) -> DataFrame:
    if "topic" not in df.columns:
        return df
    return df.filter(F.col("topic") == topic.name).drop("topic")
