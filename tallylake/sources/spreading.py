"""Increase parallelism for inputs that have too few splits to use all cores."""

from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from tallylake.sources import storage

# Minimum rows to justify a task, and minimum tasks to justify a shuffle.
_MIN_ROWS_PER_TASK = 8000
_MIN_TASKS = 3

# Number of files sampled to estimate table size. A table that reaches this is assumed to be large.
_SAMPLED_FILES = 32


def spread(
    df: DataFrame,
    path: str,
    batch_bytes: int | None = None,
    least_rows_per_task: int = _MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition a Parquet table before parsing, if that at least doubles the task count.

    Parsing costs several times more than a shuffle, and each row group is read by one task. Large
    tables already have enough row groups and are not repartitioned unless read in small batches.

    Args:
        df: The table, as a batch or streaming DataFrame.
        path: Path to the table's files.
        batch_bytes: Bytes read per micro-batch when streaming.
        least_rows_per_task: Minimum number of rows to justify a task.
    """
    spark = df.sparkSession
    file_sizes = dict(islice(storage.iter_data_files(spark, path), _SAMPLED_FILES))
    table_bytes = sum(file_sizes.values()) if len(file_sizes) < _SAMPLED_FILES else None
    read_bytes = min(
        (size for size in (table_bytes, batch_bytes) if size is not None), default=0
    )
    if not read_bytes:
        return df

    largest_file = max(file_sizes, key=file_sizes.get)
    try:
        row_count, row_group_count = storage.read_parquet_counts(spark, largest_file)
    except Py4JJavaError:
        # A stream may still be writing the file. If it is corrupt, the scan will report the error.
        return df
    estimated_file_count = read_bytes / file_sizes[largest_file]
    core_count = spark.sparkContext.defaultParallelism
    task_count = min(
        core_count, int(estimated_file_count * row_count / least_rows_per_task)
    )
    should_repartition = task_count >= max(
        _MIN_TASKS, 2 * estimated_file_count * row_group_count
    )
    return df.repartition(task_count) if should_repartition else df
