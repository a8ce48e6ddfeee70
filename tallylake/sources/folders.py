"""Size statistics, recoverable rewrites and compaction for a table's partition directories.

Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    greatest,
    lit,
    nullif,
    pmod,
    split,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallylake.functions.mappings import translate
from tallylake.sources import storage, tables

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Salt column that splits a partition's rows across output files.
_FILE = "_file"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def get_staging_dir(path: str) -> str:
    """Return a table's staging directory, located outside the table so readers never see it."""
    layer_dir, _, table_name = path.rpartition("/")
    return f"{layer_dir}/_work/{table_name}"


@dataclass(frozen=True)
class Folders:
    """The partition directories of the table at ``path``, partitioned by ``columns``."""

    spark: SparkSession
    path: str
    columns: Sequence[str]

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Folders":
        """Infer the partition columns from a table's directory layout. An empty table has none."""
        segments: list[str] = []
        while subdirs := storage.list_entries(
            spark, "/".join([path, *segments]), "*=*"
        ):
            segments.append(min(subdirs))
        return cls(spark, path, [segment.partition("=")[0] for segment in segments])

    def file_count(self) -> int:
        return self.sizes().agg(F.sum("files")).first()[0] or 0

    def sizes(self) -> DataFrame:
        """Return each partition's values, ``name``, ``folder``, ``files`` and ``bytes``."""
        schema = tables.recorded_schema(self.spark, self.path)
        fields = [
            *StructType.fromDDL(_BINARY_FILE_SCHEMA),
            *(schema[column] for column in self.columns),
        ]
        files_df = (
            self.spark.read.format("binaryFile")
            .schema(StructType(fields))
            .load(self.path)
        )
        segments = F.slice(
            split("path", "/"), -1 - len(self.columns), len(self.columns)
        )
        return files_df.groupBy(*self.columns).agg(
            self._name().alias("name"),
            F.min(array_join(segments, "/")).alias("folder"),
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
        )

    def rewrite(
        self, old_partitions: Sequence[Row], df: DataFrame, load_id: str
    ) -> None:
        """Overwrite partitions with ``df``, which may be read from those same partitions.

        The data is staged before any partition is replaced. If the writer fails after staging,
        the next writer completes the rewrite.

        Args:
            old_partitions: The partitions to replace, as rows from ``sizes``.
            df: The full new contents of those partitions and of any new ones.
            load_id: Identifier for this rewrite.
        """
        observation = Observation()
        staged_df = df.observe(observation, collect_set(self._name()).alias("names"))
        staged_df.write.mode("overwrite").parquet(self._staging)
        staged_names = set(observation.get.get("names") or ())
        emptied_dirs = "\n".join(
            row.folder for row in old_partitions if row.name not in staged_names
        )
        storage.write_text(
            self.spark, f"{self._staging}/_{load_id}.staged", emptied_dirs
        )
        self._publish(load_id)
        fs, staging_path = storage.resolve_hadoop_path(self.spark, self._staging)
        fs.delete(staging_path, True)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after staging."""
        for marker in storage.list_entries(self.spark, self._staging, "_*.staged"):
            if not self.is_done(load_id := marker[1:].removesuffix(".staged")):
                self._publish(load_id)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions whose files average less than half the target size."""
        self.recover()
        needs_compaction = col("files") > greatest(
            lit(1), 2 * col("bytes") / target_bytes
        )
        if partitions := self.sizes().filter(needs_compaction).collect():
            df = tables.read_folders(
                self.spark, self.path, [row.folder for row in partitions]
            )
            target_file_counts = {
                row.name: row.bytes // target_bytes or 1 for row in partitions
            }
            file_index = pmod(
                xxhash64(*df.columns), translate(self._name(), target_file_counts)
            )
            self.rewrite(
                partitions,
                df.withColumn(_FILE, file_index),
                storage.unique_name("compaction"),
            )

    def is_done(self, load_id: str) -> bool:
        return storage.exists(self.spark, f"{self.path}/_loads/{load_id}.done")

    def mark_done(self, load_id: str) -> None:
        storage.touch(self.spark, f"{self.path}/_loads/{load_id}.done")

    @property
    def _staging(self) -> str:
        return f"{get_staging_dir(self.path)}/staged"

    def _name(self) -> Column:
        partition_values = (
            nullif(col(column).cast("string"), lit("")) for column in self.columns
        )
        return concat_ws("/", *partition_values)

    def _publish(self, load_id: str) -> None:
        """Write the staged data to the table and mark the load as done.

        Rebalancing limits the files per partition and splits large partitions across tasks.
        """
        df = self.spark.read.parquet(self._staging)
        if _FILE in df.columns:
            df = df.repartition(*self.columns, _FILE).drop(_FILE)
        else:
            df = df.hint("rebalance", *self.columns)
        tables.write_partitions(df, self.path, self.columns)
        for partition_dir in storage.read_text(
            self.spark, f"{self._staging}/_{load_id}.staged"
        ).splitlines():
            tables.write_empty_partition(
                df.drop(*self.columns), self.path, partition_dir
            )
        self.mark_done(load_id)
