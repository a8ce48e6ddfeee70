"""File system helpers for shared storage, and utilities to materialize intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_OPTION = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def iter_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the path and size of each Parquet file at or below a path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        if (file_path := status.getPath().toString()).endswith(".parquet"):
            yield file_path, status.getLen()


def read_parquet_counts(spark: SparkSession, file: str) -> tuple[int, int]:
    """Read the row count and row group count from a Parquet file's footer."""
    _, hadoop_path = resolve_hadoop_path(spark, file)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        return reader.getRecordCount(), reader.getRowGroups().size()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, or overwrite it to update its modification time."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def list_entries(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> dict[str, int]:
    """Map matching entry names in a directory to their modification times in epoch milliseconds."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return {
        status.getPath().getName(): status.getModificationTime() for status in statuses
    }


def count_entries(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the entries in an existing directory that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return len(
        fs.listStatus(hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern))
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below an existing path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. If two writers race, either may win."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/{unique_name('_draft')}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        if not fs.exists(hadoop_path):
            raise OSError(f"{path} could not be written")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def unique_name(prefix: str) -> str:
    """Append a random UUID to the prefix to make a name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Only a local session may leave the option unset; it falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_OPTION, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_OPTION} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="tallylake-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted on application exit.

    Use this instead of ``checkpoint`` in loops. A checkpoint inherits its plan's size estimate,
    which multiplies with every self-join, whereas a table gives the optimizer its actual size.
    """
    spark = rows.sparkSession
    scratch_dir = f"{get_shared_dir(spark)}/{unique_name('scratch')}"
    rows.write.parquet(scratch_dir)
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the context. Lost partitions are recomputed.

    Rows are cached as a single struct, since columnar encoding would cost more than parsing
    them did. A count materializes the cache first, so concurrent writes don't each compute it.
    """
    packed_df = rows.selectExpr("struct(*) AS whole").persist()
    try:
        packed_df.count()
        yield packed_df.select("whole.*")
    finally:
        packed_df.unpersist()
