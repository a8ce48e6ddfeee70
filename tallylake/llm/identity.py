"""Identify documents by a compact join key that tolerates duplicate or null ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tallylake.operators.joins import lookup

DOCUMENT_KEY = ("doc_id", "content_hash")


def key_columns(content_cols: Sequence[str] = ("text",)) -> tuple[Column, Column]:
    """Return the document id and a hash of the content columns that an operator evaluates."""
    return col("doc_id").alias("doc_id"), xxhash64(*content_cols).alias("content_hash")


def join_on_document_key(
    docs: DataFrame, keys: DataFrame, how: str, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Join each document's key and full ``row`` struct to ``keys`` (at most one row per key)."""
    keyed_docs = docs.select(*key_columns(content_cols), struct("*").alias("row"))
    return lookup(keyed_docs, keys, DOCUMENT_KEY, how, match_nulls=True)
