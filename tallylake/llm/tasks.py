"""Run this package's batch functions in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tallylake.llm import arrays
from tallylake.sources import storage

# Slices of this size keep a function's working arrays small enough to fit in the CPU cache.
SLICE_BYTES = 512 * 1024

type BatchFunction = Callable[..., pa.StructArray]
type PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.StructArray]]

_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and cap the Arrow batch size if it is not set.

    Each batch is held off-heap, once by the executor and twice by its Python worker.
    """
    if spark.conf.get(_BATCH_OPTION, None) is None:
        spark.conf.set(_BATCH_OPTION, _BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    path = (
        f"{storage.get_shared_dir(spark)}/{storage.unique_name(_PACKAGE_DIR.name)}.zip"
    )
    fs, hadoop_path = storage.resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    stream.write(_build_library_archive())
    stream.close()
    fs.deleteOnExit(hadoop_path)
    spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toString())
    _shipped_app_ids.add(app_id)


@cache
def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def with_arrow_columns(
    df: DataFrame,
    func: BatchFunction,
    inputs: Sequence[Column | str],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes for each row, replacing any with the same names.

    Only the input columns are sent to Python. ``func`` receives them as Arrow arrays, in slices
    holding about ``slice_bytes`` of the first input, regardless of the size of individual values.
    """
    prepare_workers(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _slice_by_bytes(batch.field(0), slice_bytes):
                yield func(*batch[chunk].flatten()).cast(result_type)
                _release_memory()

    input_struct = struct(
        *(_to_column(value).alias(f"_{i}") for i, value in enumerate(inputs))
    )
    # Wrapping the UDF in explode() evaluates it once, however many filters reference its results.
    temp_col = storage.unique_name("computed").replace("-", "_")
    result_df = df.select(
        "*", explode(array(apply_in_slices(input_struct))).alias(temp_col)
    )
    return (
        result_df.drop(*result_schema.names).select("*", f"{temp_col}.*").drop(temp_col)
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack all columns into a ``row`` struct to avoid result name collisions."""
    return docs.select("text", struct("*").alias("row"))


def unpack_rows(docs: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the ``row`` struct back into columns, adding or replacing ``result_cols``."""
    row = reduce(
        lambda acc, name: acc.withField(name, col(name)), result_cols, col("row")
    )
    return docs.select(row.alias("row")).select("row.*")


def map_partitions(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and cast the output to ``schema``."""
    prepare_workers(df.sparkSession)
    as_table = table_maker(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield from as_table(result).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def table_maker(schema: str) -> Callable[[pa.StructArray], pa.Table]:
    """Return a function that converts a struct array to a table with the types Spark expects."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda rows: pa.Table.from_struct_array(rows).cast(arrow_schema)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``slice_bytes`` of ``column``."""
    for batch in batches:
        for chunk in _slice_by_bytes(batch[column], slice_bytes):
            yield batch[chunk]


def iter_groups(
    batches: Iterable[pa.RecordBatch], *key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by ``key``. The caller must bound group sizes."""

    def iter_keyed_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key]
            for start, length in zip(*arrays.find_runs(*columns), strict=True):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, length
                )

    for _, group in groupby(iter_keyed_chunks(), itemgetter(0)):
        chunks = [chunk for _, chunk in group]
        yield pa.concat_batches(chunks) if len(chunks) > 1 else chunks[0]


def sum_counts(
    counts: Iterable[pa.StructArray], max_rows: int
) -> Iterator[pa.StructArray]:
    """Yield partial sums of ``count`` by all other fields, buffering about ``max_rows`` rows."""

    def aggregate_counts(chunks: list[pa.StructArray]) -> pa.StructArray:
        table = pa.Table.from_struct_array(pa.chunked_array(chunks))
        keys = [name for name in table.column_names if name != "count"]
        table = table.group_by(keys, use_threads=False).aggregate([("count", "sum")])
        return (
            table.rename_columns({"count_sum": "count"})
            .to_struct_array()
            .combine_chunks()
        )

    buffer = []
    for chunk in counts:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= max_rows:
            buffer = [aggregate_counts(buffer)]
            if 2 * len(buffer[0]) >= max_rows:
                yield buffer.pop()
    if buffer:
        yield aggregate_counts(buffer)


def _release_memory() -> None:
    """Release freed memory that Arrow's pool would otherwise retain across slices and tasks."""
    pa.default_memory_pool().release_unused()


def _slice_by_bytes(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return arrays.slice_by_weight(arrays.byte_sizes(values), slice_bytes)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
