"""Read CSV files as numbered lines, and read and write lossless CSV exports."""

import uuid
from collections.abc import Mapping
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from tallylake.operators.ordered import with_running_columns, row_number_in_group
from tallylake.sources import storage

_BYTE_ORDER_MARK = "\ufeff"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_DIALECT = {
    "header": True,
    "escape": '"',
    # By default, the reader treats NUL as an escape character and drops it.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
_ROWS_PER_FILE = 1_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a directory's UTF-8 ``.csv`` files, numbered from 1 within each file.

    Large files are still split across tasks. ``delivered_at`` is the file's modification time,
    and a leading byte order mark is removed.
    """
    return with_line_numbers(
        _with_file_metadata(spark.read.text(path, pathGlobFilter="*.csv"))
    )


def read_text_stream(
    spark: SparkSession, path: str, options: Mapping[str, int]
) -> DataFrame:
    """Stream new ``.csv`` files as text. Pass each micro-batch to ``with_line_numbers``."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(path, pathGlobFilter="*.csv")
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block"),
        "value",
        col("_metadata.file_modification_time").alias("delivered_at"),
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add per-file line numbers. The input must contain whole files, still in read order."""
    lines_df = text_df.withColumn("place_in_block", monotonically_increasing_id())
    numbered_df = with_running_columns(
        lines_df,
        ["file_name"],
        ["block", "place_in_block"],
        line_no=row_number_in_group(),
    )
    without_bom = regexp_replace("value", f"^{_BYTE_ORDER_MARK}", "")
    return numbered_df.select(
        "file_name",
        col("line_no").cast("int"),
        when(col("line_no") == 1, without_bom)
        .otherwise(col("value"))
        .alias("line_text"),
        "delivered_at",
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header, overwriting any previous export.

    Nulls are written as empty fields, empty strings as two quotes, and arrays and structs as JSON.

    Raises:
        FileExistsError: If the directory contains anything other than export files.
    """
    entries = storage.list_entries(df.sparkSession, path)
    if unexpected_entries := [name for name in entries if not _is_export_file(name)]:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected_entries[0]}"
        )
    json_columns = {
        field.name: to_json(field.name, _TIMESTAMP_OPTIONS)
        for field in _nested_fields(df.schema)
    }
    writer = df.withColumns(json_columns).write.options(
        **_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, mode="overwrite")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back the original rows from an export written by ``write_export``."""
    nested_fields = _nested_fields(schema)
    csv_fields = [
        StructField(field.name, StringType()) if field in nested_fields else field
        for field in schema
    ]
    # By default, the reader also parses quoted empty strings as null. Setting nullValue to a
    # sentinel that never occurs in the data means only unquoted empty fields become null.
    options = {
        **_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    df = spark.read.options(**options).csv(path, schema=StructType(csv_fields))
    return df.withColumns(
        {
            field.name: from_json(field.name, field.dataType, _TIMESTAMP_OPTIONS)
            for field in nested_fields
        }
    )


def _nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]


def _is_export_file(name: str) -> bool:
    return name in ("_SUCCESS", "_temporary") or fnmatchcase(name, "part-*.csv")
