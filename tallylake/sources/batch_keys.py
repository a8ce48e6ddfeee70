"""Look up a batch's keys in a much larger stored table without shuffling that table."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegralType, TimestampType

from tallylake.operators.joins import broadcast_if_small, lookup


class BatchKeys:
    """The distinct keys of a batch, used for null-safe semi and anti joins."""

    def __init__(self, batch_df: DataFrame, key: Sequence[str]):
        self._batch, self._key = batch_df, key
        self._keys = broadcast_if_small(batch_df.select(*key).distinct())

    def rows_in(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in the batch."""
        candidates_df = stored_df.filter(self._is_near)
        return lookup(
            candidates_df, self._keys, self._key, "left_semi", match_nulls=True
        )

    def other_rows_in(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is not in the batch."""
        return lookup(stored_df, self._keys, self._key, "left_anti", match_nulls=True)

    @cached_property
    def _is_near(self) -> Column:
        """A range predicate on the first key column, used for data skipping.

        Sequential IDs and timestamps increase across loads, so the range excludes older files.
        The bounds are literals, so they can be pushed down to Parquet's min/max statistics.
        """
        key_column = col(self._key[0])
        key_type = self._batch.schema[self._key[0]].dataType
        if not isinstance(key_type, IntegralType | TimestampType):
            return lit(True)
        min_key, max_key = self._batch.agg(
            F.min(key_column).cast("long"), F.max(key_column).cast("long")
        ).first()
        # Casting a timestamp to long rounds down to whole seconds, so extend the upper bound.
        upper_bound = lit(max_key) + (1 if isinstance(key_type, TimestampType) else 0)
        return key_column.isNull() | key_column.between(
            lit(min_key).cast(key_type), upper_bound.cast(key_type)
        )
