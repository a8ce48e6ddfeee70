"""A byte n-gram model per language, with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Byte n-grams need no tokenization, so the same model works for every script. An n-gram is encoded
as an integer: a leading 1 bit followed by its bytes. Each text is padded with start and end markers,
two bytes that never occur in UTF-8. The end marker is predicted like any other byte.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallylake.llm import arrays, tasks
from tallylake.operators.frames import run_with_metric
from tallylake.operators.joins import broadcast_if_small, lookup
from tallylake.sources.storage import scratch_table

_BEFORE_START, _END = b"\xff", b"\xfe"
_BYTE_VALUES = 256

_LOOKUP_SCHEMA = "n_predictions long, log_probability double, missing array<long>"

# Scoring holds several values in memory per input byte, so it uses smaller batches than usual.
_SCORING_BATCH_BYTES = 256 * 1024

# A task flushes its partial counts to the shuffle once it has accumulated this many.
_COUNTS_PER_TASK = 1_000_000

# Floating-point tolerance for weights that should sum to an integer.
_ROUNDING_ERROR = 1e-6


@dataclass(frozen=True)
class NgramModel:
    """A trained byte n-gram model.

    Attributes:
        order: The maximum n-gram length in bytes.
        table: One row per hashed ``language`` and observed ``gram`` of any ``size``: its ``count``,
            the log10 ``probability`` of its last byte given the context, the log10 ``backoff``
            weight of that context, and the log10 ``gain`` over backing off.
    """

    order: int
    table: DataFrame

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 4, weight: Column | None = None
    ) -> "NgramModel":
        """Count and smooth the n-grams of ``text`` per ``lang``, treating null as its own language.

        Args:
            weight: The weight of each n-gram in a row; defaults to 1. Totals are rounded up,
                so every n-gram of every text is in the model.
        """
        if not 2 <= order <= 7:
            raise ValueError("The order must be from 2 to 7")
        weight = (lit(1) if weight is None else weight).cast("double").alias("weight")
        texts = docs.select(col("text").alias("text"), _language_hash(), weight)
        schema = "language long, gram long, count double"
        partial_counts = tasks.map_partitions(
            texts, lambda batches: _count_ngrams(batches, order), schema
        )
        total = greatest(ceil(F.sum("count") - _ROUNDING_ERROR), lit(1))
        counts = partial_counts.groupBy("language", "gram").agg(total.alias("count"))
        adjusted = _with_continuation_counts(scratch_table(counts), order)
        return cls(
            order,
            scratch_table(
                _interpolate_probabilities(scratch_table(_apply_discounts(adjusted)))
            ),
        )

    def score(
        self,
        docs: DataFrame,
        max_broadcast_grams: int = 4_000_000,
        also: Mapping[str, tasks.BatchFunction] | None = None,
    ) -> DataFrame:
        """Replace ``text`` with ``n_predictions`` (byte length plus one) and ``log_probability``.

        The most frequent n-grams are broadcast as a sorted array of hashes for a map-side lookup.
        Only n-grams missing from the broadcast are joined with the model table.

        Args:
            max_broadcast_grams: The maximum number of n-grams to broadcast. Doesn't affect results.
            also: Additional batch functions to apply to the texts, keyed by output schema. They
                run in the same round trip to the Python worker.
        """
        order, also = self.order, also or {}
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            self._hash_arrays(max_broadcast_grams)
        )

        def score_batch(texts: pa.Array, languages: pa.Array) -> pa.StructArray:
            hashes, probabilities = broadcast_index.value
            ngrams, offsets = _extract_ngrams(texts, order)
            indices = hashes.find(
                _hash_ngrams(np.repeat(languages.to_numpy(), np.diff(offsets)), ngrams)
            )
            missing = np.flatnonzero(indices < 0)
            missing_offsets = np.searchsorted(missing, offsets).astype(np.int32)
            return arrays.to_struct_array(
                n_predictions=np.diff(offsets),
                log_probability=arrays.segment_sums(
                    probabilities.take(indices), offsets
                ),
                missing=pa.ListArray.from_arrays(missing_offsets, ngrams[missing]),
                **dict(
                    field
                    for func in also.values()
                    for field in arrays.fields(func(texts))
                ),
            )

        schema = ", ".join([_LOOKUP_SCHEMA, *also])
        rows = docs.select(
            "text", _language_hash(), struct("*").dropFields("text").alias("row")
        )
        rows = tasks.with_arrow_columns(
            rows, score_batch, ["text", "language"], schema, _SCORING_BATCH_BYTES
        )
        with_ids = rows.drop("text").withColumn("number", monotonically_increasing_id())
        scored, n_missing = run_with_metric(
            with_ids, scratch_table, F.sum(size("missing"))
        )
        if n_missing:
            total = col("log_probability") + zeroifnull("rest")
            joined = lookup(scored, self._rest(scored), "number")
            scored = joined.withColumn("log_probability", total)
        output_cols = StructType.fromDDL(schema).names
        return tasks.unpack_rows(
            scored, *(name for name in output_cols if name != "missing")
        )

    def _hash_arrays(
        self, max_ngrams: int
    ) -> tuple[arrays.SortedHashIndex, np.ndarray]:
        """Return sorted hashes and their log10 probabilities, with a trailing zero for misses."""
        highest_order = self.table.filter(col("size") == self.order)
        n_distinct, n_occurrences = highest_order.agg(
            F.count("*"), F.sum("count")
        ).first()
        if n_distinct > max_ngrams:
            # Fewer than k n-grams can each account for more than 1/k of all occurrences.
            highest_order = highest_order.filter(
                col("count") > n_occurrences / max_ngrams
            )
        rows = highest_order.select("language", "gram", "probability").toArrow()
        hashes = _hash_ngrams(rows["language"].to_numpy(), rows["gram"].to_numpy())
        sort_order = np.argsort(hashes)
        return arrays.SortedHashIndex(hashes[sort_order]), np.append(
            rows["probability"].take(sort_order), 0.0
        )

    def _rest(self, scored: DataFrame) -> DataFrame:
        """Sum the log10 probabilities of each text's n-grams that are missing from the broadcast.

        Whether or not an n-gram was seen in training, its score is the uniform byte log probability
        plus the backoff of each observed context and the gain of each observed suffix.
        """
        missing = scored.select("number", "language", explode("missing").alias("whole"))
        ngrams = (
            missing.select("language", "whole")
            .distinct()
            .withColumn("size", lit(self.order))
        )
        suffixes = ngrams.select(
            "language", "whole", explode(_suffixes("whole")).alias("gram")
        )
        gains = self.table.select("language", "gram", "gain")
        backoffs = self.table.groupBy("language", _ngram_context()).agg(
            F.max("backoff").alias("backoff")
        )
        suffixes = lookup(suffixes, gains, ["language", "gram"]).select(
            "*", _ngram_context()
        )
        log_prob = F.sum(zeroifnull("gain") + zeroifnull("backoff")) - math.log10(
            _BYTE_VALUES
        )
        probabilities = (
            lookup(suffixes, backoffs, ["language", "context"])
            .groupBy("language", "whole")
            .agg(log_prob.alias("rest"))
        )
        joined = lookup(missing, probabilities, ["language", "whole"], "inner")
        return joined.groupBy("number").agg(F.sum("rest").alias("rest"))


def _language_hash() -> Column:
    return xxhash64("lang").alias("language")


def _ngram_context() -> Column:
    return shiftright("gram", 8).alias("context")


def _suffixes(ngram_col: str) -> Column:
    """Return an array of the n-gram's suffixes, from 1 to ``size`` bytes long."""
    leading_bit = "shiftleft(1L, 8 * bytes)"
    return expr(
        f"transform(sequence(1, size), bytes -> {leading_bit} + {ngram_col} % {leading_bit})"
    )


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add the lower-order n-grams, each counted by its number of distinct preceding bytes."""
    highest_order = counts.withColumn("size", lit(order))
    suffixes = highest_order.select(
        "language", posexplode(_suffixes("gram")).alias("size", "gram")
    )
    shorter_suffix = element_at(_suffixes("gram"), -1).alias("gram")
    lower_order = (
        suffixes.filter("size > 0")
        .distinct()
        .select("language", shorter_suffix, "size")
    )
    return highest_order.unionByName(
        lower_order.groupBy("language", "gram", "size").count()
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``own``) and backoff weight (``spared``)."""
    counts_of_counts = [
        count_if(col("count") == count).alias(f"n{count}") for count in range(1, 5)
    ]

    def estimate_discount(count: int) -> Column:
        ratio = expr(
            f"try_divide(n1, n1 + 2 * n2) * try_divide(n{count + 1}, n{count})"
        )
        estimate = count - (count + 1) * ratio
        # With too few n-grams, the estimate is null or reserves no mass for unseen n-grams.
        return when(estimate > 0, estimate).otherwise(count / 2)

    by_size = counts.groupBy("language", "size").agg(*counts_of_counts)
    discounts = by_size.select(
        "language", "size", array(*map(estimate_discount, (1, 2, 3))).alias("cuts")
    )
    discount = element_at("cuts", least("count", lit(3)).cast("int"))
    # Window partitions stay small: a context has at most one row per byte value.
    context_window = Window.partitionBy("language", _ngram_context())
    total = F.sum("count").over(context_window)
    return lookup(counts, broadcast_if_small(discounts), ["language", "size"]).select(
        *counts.columns,
        ((col("count") - discount) / total).alias("own"),
        (F.sum(discount).over(context_window) / total).alias("spared"),
    )


def _interpolate_probabilities(discounted: DataFrame) -> DataFrame:
    """Interpolate each n-gram's probability with its suffixes', down to a uniform distribution."""
    steps = discounted.selectExpr(
        "language", "gram AS suffix", "struct(size, own, spared) AS step"
    )
    suffixes = discounted.withColumn("suffix", explode(_suffixes("gram")))
    backoff_chains = (
        lookup(suffixes, steps, ["language", "suffix"], "inner")
        .groupBy(*discounted.columns)
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    lower_order_prob = aggregate(
        F.slice("steps", 1, col("size") - 1),
        lit(1 / _BYTE_VALUES),
        lambda acc, step: step["own"] + step["spared"] * acc,
    )
    return backoff_chains.withColumn(
        "backed_off", col("spared") * lower_order_prob
    ).selectExpr(
        *("language", "gram", "size", "count"),
        "log10(own + backed_off) AS probability",
        "log10(spared) AS backoff",
        "log10(1 + own / backed_off) AS gain",
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, along with per-text offsets."""
    text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padding = _BEFORE_START * (order - 1)
    data = np.frombuffer(padding + (_END + padding).join(text_bytes) + _END, np.uint8)
    ngrams = np.zeros(len(data) - len(padding), np.uint32 if order <= 4 else np.int64)
    for i in range(order):
        ngrams <<= 8
        ngrams |= data[i : i + len(ngrams)]
    ngrams = ngrams[data[len(padding) :] != _BEFORE_START[0]].astype(np.int64) + (
        1 << 8 * order
    )
    return ngrams, arrays.lengths_to_offsets(
        np.fromiter(map(len, text_bytes), np.int64) + 1
    )


def _hash_ngrams(languages: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    return (languages + ngrams).view(np.uint64) * arrays.GOLDEN_RATIO_64


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.StructArray]:
    def iter_partial_counts() -> Iterator[pa.StructArray]:
        for batch in tasks.slices(batches, "text", 8 * tasks.SLICE_BYTES):
            languages = batch["language"].to_numpy()
            weights = batch["weight"].to_numpy()
            for language, weight in set(zip(languages, weights, strict=True)):
                in_group = (languages == language) & (weights == weight)
                ngrams, _ = _extract_ngrams(batch["text"].filter(in_group), order)
                ngrams.sort()
                run_starts, counts = arrays.find_runs(ngrams)
                language_ids = np.full(len(run_starts), language)
                yield arrays.to_struct_array(
                    language=language_ids,
                    gram=ngrams[run_starts],
                    count=counts * weight,
                )

    return tasks.sum_counts(iter_partial_counts(), _COUNTS_PER_TASK)
