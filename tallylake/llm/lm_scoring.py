"""Score documents with a hidden Markov language model trained on the corpus.

Each hidden state emits a symbol, and each symbol emits a word. Frequent words get a dedicated
symbol; other words share a symbol by suffix and are emitted in proportion to their counts. This
bounds the data held by each task, while the full vocabulary grows with the corpus and remains a
distributed table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from tallylake.llm import arrays, tasks
from tallylake.llm.hmm import MAX_SYMBOLS, HiddenMarkovModel
from tallylake.llm.words import LOWER_CASE, Words
from tallylake.operators.joins import lookup
from tallylake.sources.storage import scratch_table

# Symbol 0 marks end of text. It is followed by buckets for three-byte suffixes, modulo a prime.
_END_SYMBOL = 0
_NUM_SUFFIX_BUCKETS = 4093
_FIRST_WORD_SYMBOL = 1 + _NUM_SUFFIX_BUCKETS

# Minimum count for a word to get a dedicated symbol, and maximum length of a broadcast word.
_MIN_WORD_SYMBOL_COUNT = 10
_BROADCAST_WORD_BYTES = 32

_SMOOTHING = 0.5
_COUNTS_PER_TASK = 1_500_000
_ENCODED_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, log_divisors double, symbols binary, "
    "rare_words array<binary>"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    states: int = 8,
    iterations: int = 4,
    word_symbols: int = 1 << 15,
    broadcast_words: int = 1 << 21,
) -> DataFrame:
    """Train on the rows that are not held out and compute the log10 probability of every ``text``.

    Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an
    end-of-text token. Texts are never shuffled: they are materialized once as symbol sequences,
    which training then reads.

    Returns one row per input row, and duplicate rows count once per occurrence. Null texts are
    treated as empty, and rows where ``held_out`` is null are used for training. With no training
    rows, the symbol distribution is roughly uniform. Other columns are ignored.

    Args:
        held_out: Predicate selecting the rows to score but exclude from training.
        states: Number of hidden states.
        iterations: Number of Baum-Welch passes over the training texts.
        word_symbols: Maximum number of words with a dedicated symbol.
        broadcast_words: Maximum number of words to broadcast. Counts for the rest are joined.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens``, ``base_score`` (from the smoothed unigram counts alone) and ``score``.
    """
    if not word_symbols <= min(broadcast_words, MAX_SYMBOLS - _FIRST_WORD_SYMBOL):
        raise ValueError("There are too many word symbols")
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        "doc_id", col("text").alias("text"), is_held_out.alias("held_out")
    )

    vocabulary = _count_words(texts.filter("NOT held_out"))
    lexicon = _Lexicon.of(vocabulary, word_symbols, broadcast_words)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    encoded = tasks.with_arrow_columns(
        texts, lambda batch: lexicon_bc.value.encode(batch), ["text"], _ENCODED_SCHEMA
    )
    with_row_ids = encoded.drop("text").withColumn(
        "number", monotonically_increasing_id()
    )
    encoded = scratch_table(with_row_ids)

    training = encoded.filter("NOT held_out")
    model = HiddenMarkovModel.train(training, lexicon.frequencies(), states, iterations)
    log_counts = col("log_counts") + zeroifnull("rare_log_counts")
    total_weight = lexicon.tokens + _SMOOTHING * (lexicon.types + 1)
    scored = model.score(encoded).drop("symbols", "rare_words")
    return lookup(scored, _aggregate_rare_words(encoded, vocabulary), "number").select(
        *("doc_id", "held_out", "n_tokens"),
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log10(lit(total_weight))).alias("base_score"),
        (col("log_likelihood") + log_counts - col("log_divisors")).alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its suffix symbol (``ending``) and ``count``.

    The end-of-text token is represented by the empty word.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        for batch in tasks.slices(batches, "text", 4 * tasks.SLICE_BYTES):
            words = Words(batch["text"], LOWER_CASE)
            encoded = words.strings.dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            yield arrays.to_struct_array(
                word=pa.concat_arrays(
                    [encoded.dictionary, pa.array([b""], pa.large_binary())]
                ),
                ending=np.append(
                    _suffix_symbols(words)[arrays.first_occurrence_indices(word_ids)],
                    _END_SYMBOL,
                ),
                count=np.append(np.bincount(word_ids), len(batch)),
            )

    partial_counts = tasks.map_partitions(
        texts.select("text"),
        lambda batches: tasks.sum_counts(count_batches(batches), _COUNTS_PER_TASK),
        "word binary, ending int, count long",
    )
    return scratch_table(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )


def _aggregate_rare_words(encoded: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute each text's known-word count and log-count sum over its non-broadcast words."""
    occurrences = encoded.select("number", explode("rare_words").alias("word"))
    return (
        lookup(occurrences, vocabulary.drop("ending"), "word")
        .groupBy("number")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(zeroifnull("count") + _SMOOTHING)).alias("rare_log_counts"),
        )
    )


def _suffix_symbols(words: Words) -> np.ndarray:
    return 1 + words.endings(3) % _NUM_SUFFIX_BUCKETS


@dataclass(frozen=True)
class _Lexicon:
    """The size-bounded part of the vocabulary that is broadcast to executors.

    Attributes:
        tokens: Number of training tokens.
        types: Number of distinct training tokens.
        hashes: Hash index of the broadcast words. The next three fields follow its order.
        words: The broadcast words, as bytes.
        log_counts: Log10 of each broadcast word's smoothed count.
        symbols: Symbol of each broadcast word.
        weights: Sum of the smoothed word counts per symbol. Suffix symbols also include one
            unseen word. P(word | symbol) is the word's smoothed count divided by this weight.
        n_texts: Number of training texts, which equals the end-of-text token count.
    """

    tokens: int
    types: int
    hashes: arrays.SortedHashIndex
    words: pa.Array
    log_counts: np.ndarray
    symbols: np.ndarray
    weights: np.ndarray
    n_texts: int

    @classmethod
    def of(
        cls, vocabulary: DataFrame, word_symbols: int, broadcast_words: int
    ) -> "_Lexicon":
        suffix_stats = (
            vocabulary.groupBy("ending").agg(F.sum("count"), count("*")).toArrow()
        )
        suffixes, token_counts, type_counts = (
            column.to_numpy() for column in suffix_stats.columns
        )
        total_tokens = int(token_counts.sum())

        # This bounds the collected rows: fewer than n words can each exceed 1/n of all tokens.
        is_frequent = col("count") > total_tokens / broadcast_words
        is_short = length("word").between(1, _BROADCAST_WORD_BYTES)
        frequent_words = vocabulary.filter(is_frequent & is_short).toArrow()
        hashes, order = np.unique(
            Words(frequent_words["word"]).hashes, return_index=True
        )
        counts, symbols = (
            frequent_words[name].to_numpy()[order] for name in ("count", "ending")
        )

        dedicated_indices = np.flatnonzero(
            (counts > total_tokens / word_symbols) & (counts >= _MIN_WORD_SYMBOL_COUNT)
        )
        weights = np.full(_FIRST_WORD_SYMBOL, _SMOOTHING)
        weights[suffixes] += token_counts + _SMOOTHING * type_counts * (
            suffixes != _END_SYMBOL
        )
        np.subtract.at(
            weights, symbols[dedicated_indices], counts[dedicated_indices] + _SMOOTHING
        )
        symbols[dedicated_indices] = _FIRST_WORD_SYMBOL + np.arange(
            len(dedicated_indices)
        )
        return cls(
            tokens=total_tokens,
            types=int(type_counts.sum()),
            hashes=arrays.SortedHashIndex(hashes),
            words=frequent_words["word"]
            .cast(pa.large_binary())
            .combine_chunks()
            .take(order),
            log_counts=np.log10(counts + _SMOOTHING),
            symbols=symbols,
            weights=np.append(weights, counts[dedicated_indices] + _SMOOTHING),
            n_texts=int(token_counts[suffixes == _END_SYMBOL].sum()),
        )

    def frequencies(self) -> np.ndarray:
        return self.weights / self.weights.sum()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text as a symbol sequence.

        Also returns partial sums over the broadcast words and end-of-text token, and the
        remaining words as ``rare_words``.
        """
        words = Words(texts, LOWER_CASE)
        lexicon_indices = self.hashes.find(words.hashes)
        matched = np.flatnonzero(lexicon_indices >= 0)
        is_exact_match = pc.equal(
            self.words.take(lexicon_indices[matched]),
            words.strings.filter(lexicon_indices >= 0),
        )
        matched = matched[is_exact_match.to_numpy(zero_copy_only=False)]
        is_rare = np.ones(len(words), bool)
        is_rare[matched] = False

        symbols = _suffix_symbols(words)
        symbols[matched] = self.symbols[lexicon_indices[matched]]
        symbols = np.insert(symbols, words.bounds[1:], _END_SYMBOL)
        offsets = arrays.lengths_to_offsets(words.counts + 1)
        matched_offsets = np.searchsorted(matched, words.bounds)
        rare_words = words.strings.filter(is_rare)
        log_counts = arrays.segment_sums(
            self.log_counts[lexicon_indices[matched]], matched_offsets
        )
        return arrays.to_struct_array(
            n_tokens=words.counts + 1,
            n_known=np.diff(matched_offsets) + (self.n_texts > 0),
            log_counts=log_counts + np.log10(self.n_texts + _SMOOTHING),
            log_divisors=arrays.segment_sums(
                np.log10(self.weights).take(symbols), offsets
            ),
            symbols=arrays.to_binary_array(symbols.astype(np.uint16), 2 * offsets),
            rare_words=arrays.to_list_array(
                words.owners[is_rare], rare_words, len(texts)
            ),
        )
