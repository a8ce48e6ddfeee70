"""Suggest a label based on its frequency in similar historical postings.

The model is a distributed frequency table. Unlike a classifier with a weight per class and
feature, it never has to fit on one machine as the number of cost centers and partners grows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    explode,
    explode_outer,
    greatest,
    lit,
    struct,
    transform,
    zeroifnull,
)

from tallylake.operators.joins import lookup

# Pseudocount added to each context's total, so that 40 out of 42 scores higher than 1 out of 1.
_CONFIDENCE_SMOOTHING = 2


@dataclass(frozen=True)
class LabelSuggester:
    """Suggests the most frequent label among training rows that share a context.

    Attributes:
        label: The target column.
        contexts: Named groups of string columns. Rows with equal values in a group share a context.
        words: Optional array column of tokens, each of which is an additional context.
    """

    label: str
    contexts: Mapping[str, Sequence[str]]
    words: str | None = None

    def fit(self, train_df: DataFrame) -> DataFrame:
        """Return the model: the most frequent label per ``context``, with its ``confidence``."""
        contexts = array_append(self._contexts(), _fallback_context())
        exploded = train_df.select(explode(contexts).alias("context"), self.label)
        counts = exploded.groupBy("context", self.label).count()
        most_frequent = F.max(struct("count", self.label))
        return counts.groupBy("context").agg(
            most_frequent[self.label].alias("suggestion"),
            (most_frequent["count"] / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
                "confidence"
            ),
        )

    def suggest(
        self, model: DataFrame, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return the highest-confidence ``suggestion`` for each row, identified by ``keys``."""
        best_match = F.max(struct("confidence", "suggestion"))
        fallback = (
            model.filter(col("context") == _fallback_context()).agg(best_match).scalar()
        )
        exploded = df.select(*keys, explode_outer(self._contexts()).alias("context"))
        predictions = (
            lookup(exploded, model, "context")
            .groupBy(*keys)
            .agg(best_match.alias("best"))
        )
        return predictions.withColumn("best", greatest("best", fallback)).select(
            *keys, "best.suggestion", zeroifnull("best.confidence").alias("confidence")
        )

    def _contexts(self) -> Column:
        column_groups = self.contexts.items()
        contexts = array(
            *(array(lit(name), *columns) for name, columns in column_groups)
        )
        if self.words:
            word_contexts = transform(self.words, lambda word: array(lit("word"), word))
            contexts = concat(contexts, word_contexts)
        return contexts


def _fallback_context() -> Column:
    """Return the context shared by all rows, which ensures that every row gets a suggestion."""
    return array(lit("any"))
