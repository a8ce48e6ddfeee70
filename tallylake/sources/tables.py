"""Read, overwrite and append to plain Parquet tables."""

import hashlib
import json
import secrets
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallylake.sources import storage

# Partition columns used only for file layout: by the load that created the partition, or by key
# range. Other tools would skip these directories if the names began with an underscore.
LOAD_ID_COLUMN = "load_id"
KEY_PARTITION_COLUMN = "key_slice"

_CURRENT = "current"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame | None:
    """Read a Parquet table, or return None if it was never written. Other read errors propagate.

    Uses the given schema, falling back to the recorded schema and then to inference from one file.
    """
    if not storage.exists(spark, path):
        return None
    schema = schema or recorded_schema(spark, path)
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_folders(spark: SparkSession, path: str, folders: Sequence[str]) -> DataFrame:
    """Read the given partition directories without listing others. Requires a recorded schema."""
    reader = spark.read.schema(recorded_schema(spark, path)).option("basePath", path)
    return reader.parquet(*(f"{path}/{folder}" for folder in folders))


def read_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table like ``read_table``, dropping the layout-only partition columns."""
    df = read_table(spark, path)
    return None if df is None else df.drop(LOAD_ID_COLUMN, KEY_PARTITION_COLUMN)


def record_schema(df: DataFrame, path: str) -> None:
    """Save a DataFrame's schema before a write, so that readers need not open every file."""
    schema_json = df.schema.toNullable().json()
    schema_path = (
        f"{path}/_schemas/{hashlib.sha256(schema_json.encode()).hexdigest()[:16]}.json"
    )
    if not storage.exists(df.sparkSession, schema_path):
        storage.write_text(df.sparkSession, schema_path, schema_json)


def recorded_schema(spark: SparkSession, path: str) -> StructType | None:
    """Merge all schemas recorded for a table, or return None if there are none."""
    schema_files = storage.list_entries(spark, f"{path}/_schemas", "*.json")
    fields = {}
    for filename in sorted(schema_files, key=schema_files.get):
        schema = json.loads(storage.read_text(spark, f"{path}/_schemas/{filename}"))
        fields |= {field.name: field for field in StructType.fromJson(schema)}
    return StructType(list(fields.values())) if fields else None


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and read it back, checkpointing the input first if the table exists."""
    spark = df.sparkSession
    df = storage.checkpoint(df) if storage.exists(spark, path) else df
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def swap_table(df: DataFrame, path: str) -> None:
    """Replace the data and schema of a table that may have concurrent readers.

    The table is a single partition, which Spark writes to a staging directory and swaps in on
    commit. A crash before the commit leaves the old data intact.
    """
    _overwrite_partitions(
        df.withColumn(LOAD_ID_COLUMN, lit(_CURRENT)), path, [LOAD_ID_COLUMN]
    )


def truncate_swapped_table(template_df: DataFrame, path: str) -> None:
    """Truncate a table written by ``swap_table``. Do nothing if it doesn't exist."""
    if storage.exists(template_df.sparkSession, path):
        write_empty_partition(template_df, path, f"{LOAD_ID_COLUMN}={_CURRENT}")


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in the DataFrame."""
    record_schema(df, path)
    _overwrite_partitions(df, path, partition_by)


def write_empty_partition(
    template_df: DataFrame, path: str, partition_dir: str
) -> None:
    """Overwrite a partition with an empty, schema-only Parquet file."""
    template_df.limit(0).write.mode("overwrite").parquet(f"{path}/{partition_dir}")


def append(df: DataFrame, path: str, load_id: str | None = None) -> None:
    """Append a DataFrame as a single load.

    Each load has its own partition, so concurrent writers don't conflict, and a retry with the
    same load ID overwrites the earlier attempt.
    """
    write_partitions(
        df.withColumn(LOAD_ID_COLUMN, lit(load_id or storage.unique_name("run"))),
        path,
        [LOAD_ID_COLUMN],
    )


def append_files(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append files to a table's partitions. Not safe with concurrent writers."""
    record_schema(df, path)
    # With the default attempt ID, the commit would also pick up files left by a killed writer.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    df.write.mode("append").options(**attempt_options).partitionBy(
        *partition_by
    ).parquet(path)


def _overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
