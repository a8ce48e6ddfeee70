"""Exact substring deduplication with sharded Aho-Corasick automata.

Documents are shuffled into shards once, and the shuffle output is read three times:

1. Each window of words is anchored at its minimum-hash n-gram (Schleimer, Wilkerson and Aiken,
   "Winnowing", 2003). Identical windows have the same anchor and adjacent windows tend to share
   one, so counting about one anchor per seven words finds every candidate duplicate.
2. Passages around recurring anchors are grouped by anchor and compared word by word to confirm
   which windows have an earlier occurrence.
3. Confirmed phrases are sent back to the shards that contain them. Each shard compiles its
   phrases into automata and scans all its documents with them.

A shard emits each distinct anchor and passage only once. Even for the most frequent text, a task
receives at most one row per shard, and automaton size does not grow with the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallylake.llm import arrays, tasks
from tallylake.llm.words import Words
from tallylake.operators.joins import broadcast_if_small, lookup
from tallylake.sources.storage import scratch_table

_ANCHOR_SCHEMA = "anchor long, shard int, places int"
_PASSAGE_SCHEMA = "key long, doc_id long, tie long, shard int, start int, recurs boolean, passage binary"
_PHRASE_SCHEMA = "shard int, start int, windows int, is_repeat boolean"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>, kept_text string"
)

# Per-row overhead counted towards a shard's size, in addition to the text.
_ROW_BYTES = 32

_WINDOWS_PER_PHRASE = 256
_WORDS_PER_AUTOMATON = 400_000

# An automaton scans a node's edges linearly, so word IDs use a few characters from small alphabets.
_CHARS_PER_WORD_ID = 3


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    anchor_words: int = 8,
    shard_bytes: int = 4 * 1024 * 1024,
    common_anchor_places: int = 1000,
) -> DataFrame:
    """Remove from each ``text`` the words of every window that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id``,
    or an earlier position in the same text. Duplicates are detected in the original input, not
    in the text that remains after removal.

    Each input row produces one output row, and a null text has no words. Rows with a null
    ``doc_id`` sort last. Ties on ``doc_id`` are broken deterministically by text hash, and one of
    two identical rows counts as the duplicate. Other columns are ignored.

    Args:
        window: Minimum number of consecutive words that counts as a duplicate.
        anchor_words: Words per anchor. Shorter anchors are fewer but recur more often by chance.
        shard_bytes: Target bytes of text per shard. A task holds one shard at a time.
        common_anchor_places: An anchor with more occurrences is treated as a hot key, and its
            windows are grouped by their own hashes instead. The last three options affect only
            performance, never the result.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, ``removed_spans`` (end-exclusive UTF-8 byte
        offsets) and ``kept_text`` (the remaining words joined by spaces).
    """
    if min(window, anchor_words) < 1:
        raise ValueError("Windows and anchors need at least one word")
    tasks.prepare_workers(docs.sparkSession)
    search = _DuplicateSearch(window, min(anchor_words, window))
    as_anchors, as_passages, as_result = map(
        tasks.table_maker, (_ANCHOR_SCHEMA, _PASSAGE_SCHEMA, _RESULT_SCHEMA)
    )
    shards = _assign_shards(docs, shard_bytes).groupBy("shard")

    anchors_df = shards.applyInArrow(
        lambda shard: as_anchors(search.anchors(shard)), _ANCHOR_SCHEMA
    )
    recurring_df = (
        anchors_df.withColumn(
            "places", F.sum("places").over(Window.partitionBy("anchor"))
        )
        .filter("places > 1")
        .select(
            "shard", "anchor", (col("places") > common_anchor_places).alias("is_common")
        )
    )
    passages_df = shards.cogroup(recurring_df.groupBy("shard")).applyInArrow(
        lambda shard, anchors: as_passages(search.passages(shard, anchors)),
        _PASSAGE_SCHEMA,
    )
    sorted_df = passages_df.repartition("key").sortWithinPartitions(
        "key", asc_nulls_last("doc_id"), "tie", "shard", "start"
    )
    phrases_df = tasks.map_partitions(
        sorted_df.drop("doc_id", "tie"), search.confirm, _PHRASE_SCHEMA
    )
    return shards.cogroup(phrases_df.groupBy("shard")).applyInArrow(
        lambda shard, phrases: as_result(search.remove(shard, phrases)), _RESULT_SCHEMA
    )


def _assign_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each document a ``shard`` and a ``tie`` value that breaks ties on ``doc_id``.

    Identical rows share a shard unless they would exceed ``shard_bytes``. In that case they are
    salted with unique IDs and materialized, so that a retried task assigns the same shards.
    """
    key_cols = ["doc_id", "tie"]
    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    df = df.withColumns({"tie": xxhash64("text"), "copy": lit(None).cast("long")})
    group_bytes = F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)
    is_skewed = (count("*") > 1) & (group_bytes > shard_bytes)
    key_stats_df = df.groupBy(*key_cols).agg(
        group_bytes.alias("bytes"), is_skewed.alias("is_crowd")
    )
    total_bytes, has_skew = key_stats_df.agg(
        F.sum("bytes"), bool_or("is_crowd")
    ).first()
    if has_skew:
        skewed_keys_df = broadcast_if_small(
            key_stats_df.filter("is_crowd").select(*key_cols)
        )
        skewed_df, unskewed_df = (
            lookup(df, skewed_keys_df, key_cols, how, match_nulls=True)
            for how in ("left_semi", "left_anti")
        )
        salted_df = scratch_table(
            skewed_df.withColumn("copy", monotonically_increasing_id())
        )
        df = unskewed_df.unionByName(salted_df)

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, math.ceil((total_bytes or 0) / shard_bytes))
    shard = pmod(xxhash64(*key_cols, "copy"), n_shards).cast("int")
    return df.withColumn("shard", shard).drop("copy")


class _Shard:
    """A shard's documents, sorted so that word indices are stable across passes."""

    def __init__(self, docs: pa.Table):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("tie", "ascending")])
        self.words = Words(self.docs["text"])
        self.docs = self.docs.drop_columns("text")

    def column(self, name: str, word_indices: np.ndarray) -> pa.Array:
        """Return a column's value for the document containing each of the given words."""
        return self.docs[name].combine_chunks().take(self.words.owners[word_indices])


@dataclass(frozen=True)
class _DuplicateSearch:
    """The stages of the duplicate search, for given window and anchor sizes in words."""

    window: int
    anchor_words: int

    def anchors(self, docs: pa.Table) -> pa.StructArray:
        """Return a shard's distinct anchors with their occurrence counts."""
        anchors = np.sort(self._anchored(_Shard(docs).words)[2])
        run_starts, counts = arrays.find_runs(anchors)
        shard_ids = np.full(len(run_starts), docs["shard"][0].as_py())
        return arrays.to_struct_array(
            anchor=anchors[run_starts].view(np.int64), shard=shard_ids, places=counts
        )

    def passages(self, docs: pa.Table, recurring_anchors: pa.Table) -> pa.StructArray:
        """Return the shard's first occurrence of each passage around a recurring anchor."""
        shard = _Shard(docs)
        starts, window_counts, keys = self._around(shard.words, recurring_anchors)
        sizes = window_counts + self.window - 1
        encoded = _build_passages(shard.words, starts, sizes).dictionary_encode()
        passage_ids = encoded.indices.to_numpy()
        first_indices = arrays.first_occurrence_indices(passage_ids)
        return arrays.to_struct_array(
            key=keys[first_indices].view(np.int64),
            **{
                name: shard.column(name, starts[first_indices])
                for name in ("doc_id", "tie", "shard")
            },
            start=starts[first_indices],
            recurs=np.bincount(passage_ids) > 1,
            passage=encoded.dictionary,
        )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        """Yield confirmed duplicate phrases from passages sorted by key and position.

        A phrase is identified by a position in a shard. ``is_repeat`` is true if the phrase has
        an earlier occurrence; otherwise it is known to occur again later in that shard.
        """
        carryover = pa.array([], pa.large_binary())
        carryover_key = None
        for batch in tasks.slices(batches, "passage"):
            keys = batch["key"].to_numpy()
            carryover = carryover if keys[0] == carryover_key else carryover[:0]
            texts = pa.concat_arrays(
                [carryover, batch["passage"].cast(pa.large_binary())]
            )
            words = Words(texts)
            is_repeat = words.repeated_windows(self.window)
            is_repeat[: words.bounds[len(carryover)]] = False
            run_starts, window_counts = words.stretches(is_repeat)
            text_indices = words.owners[run_starts]
            repeats = (
                text_indices - len(carryover),
                run_starts - words.bounds[text_indices],
                window_counts,
            )
            yield _build_phrases(batch, *repeats, is_repeat=True)

            row_indices = np.flatnonzero(batch["recurs"].to_numpy(zero_copy_only=False))
            window_counts = words.window_counts(self.window)[
                row_indices + len(carryover)
            ]
            yield _build_phrases(batch, row_indices, 0, window_counts, is_repeat=False)

            last_key_start = np.searchsorted(keys, keys[-1])
            last_key_texts = (
                texts[len(carryover) + last_key_start :] if last_key_start else texts
            )
            carryover = last_key_texts.unique()
            carryover_key = keys[-1]

    def remove(self, docs: pa.Table, phrases: pa.Table) -> pa.StructArray:
        """Remove duplicate occurrences of the given phrases from a shard's documents."""
        shard = _Shard(docs)
        words = shard.words
        starts, window_counts, is_repeat = (
            phrases[name].to_numpy() for name in ("start", "windows", "is_repeat")
        )
        repeat_mask = arrays.ranges_to_mask(
            starts[is_repeat], window_counts[is_repeat], len(words)
        )
        merged_starts, merged_counts = words.stretches(repeat_mask, _WINDOWS_PER_PHRASE)
        min_starts = np.concatenate([merged_starts, starts[~is_repeat] + 1])
        starts = np.concatenate([merged_starts, starts[~is_repeat]])
        sizes = (
            np.concatenate([merged_counts, window_counts[~is_repeat]]) + self.window - 1
        )

        is_removed = _mark_duplicate_words(words, starts, sizes, min_starts)
        n_removed = arrays.segment_sums(is_removed, words.bounds)
        return arrays.to_struct_array(
            doc_id=shard.docs["doc_id"].combine_chunks(),
            n_words=words.counts,
            n_removed=n_removed,
            removed_spans=words.byte_spans(is_removed),
            kept_text=_join_with_spaces(
                words.strings.filter(~is_removed), words.counts - n_removed
            ),
        )

    def _anchored(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return start, length and anchor for each run of windows sharing an anchor position."""
        ngrams_per_window = self.window - self.anchor_words + 1
        ngram_hashes = words.window_hashes(self.anchor_words)
        min_hashes, covered = ngram_hashes.copy(), 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        # A run ends with the window that starts at its anchor, even if an identical n-gram follows.
        anchors_before = arrays.lengths_to_offsets(ngram_hashes == min_hashes)
        starts = words.window_starts(self.window)
        run_starts, run_lengths = arrays.find_runs(
            min_hashes[starts], anchors_before[starts], words.owners[starts]
        )
        return (
            starts[run_starts],
            run_lengths,
            arrays.mix64(min_hashes[starts[run_starts]]),
        )

    def _around(
        self, words: Words, recurring_anchors: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return runs with a recurring anchor, split into single windows if it is a hot key."""
        starts, window_counts, anchors = self._anchored(words)
        anchor_indices = pc.index_in(
            anchors.view(np.int64), recurring_anchors["anchor"].combine_chunks()
        )
        matched_runs = np.flatnonzero(
            anchor_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        is_common = (
            recurring_anchors["is_common"].take(anchor_indices.drop_null()).to_numpy()
        )
        split_counts = np.where(is_common, window_counts[matched_runs], 1)
        starts = arrays.concat_ranges(starts[matched_runs], split_counts)
        matched_runs = np.repeat(matched_runs, split_counts)
        is_common = np.repeat(is_common, split_counts)
        keys = anchors[matched_runs]
        keys[is_common] = words.hashes_at(starts[is_common], self.window)
        return starts, np.where(is_common, 1, window_counts[matched_runs]), keys


def _mark_duplicate_words(
    words: Words, starts: np.ndarray, sizes: np.ndarray, min_starts: np.ndarray
) -> np.ndarray:
    """Flag the words of each match that starts at or after its phrase's ``min_starts`` entry."""
    encoded_text = _encode_word_ids(words) if len(starts) else ""
    is_removed = np.zeros(len(words), bool)
    # An automaton keeps the last of identical phrases, so add the one that removes the most last.
    order = np.argsort(-min_starts)
    for chunk in arrays.slice_by_weight(sizes[order], _WORDS_PER_AUTOMATON):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        phrase_ids = order[chunk]
        char_spans = _CHARS_PER_WORD_ID * np.stack(
            [starts[phrase_ids], starts[phrase_ids] + sizes[phrase_ids]]
        )
        for phrase_id, start, end in zip(
            phrase_ids.tolist(), *char_spans.tolist(), strict=True
        ):
            automaton.add_word(encoded_text[start:end], phrase_id)
        automaton.make_automaton()

        matches = np.fromiter(
            chain.from_iterable(automaton.iter(encoded_text)), np.int64
        )
        last_words = matches[0::2] // _CHARS_PER_WORD_ID
        matched_ids = matches[1::2]
        first_words = last_words - sizes[matched_ids] + 1
        is_valid = (first_words >= min_starts[matched_ids]) & (
            words.owners[first_words] == words.owners[last_words]
        )
        is_removed |= arrays.ranges_to_mask(
            first_words[is_valid], sizes[matched_ids[is_valid]], len(words)
        )
    return is_removed


def _encode_word_ids(words: Words) -> str:
    """Encode the words as a string of fixed-width IDs, with a separate alphabet per digit."""
    encoded = words.strings.dictionary_encode()
    base = int(len(encoded.dictionary) ** (1 / _CHARS_PER_WORD_ID)) + 1
    digit_positions = np.arange(_CHARS_PER_WORD_ID)
    digits = np.arange(len(encoded.dictionary))[:, None] // base**digit_positions % base
    code_units = (1 + digits + base * digit_positions).astype("<u2")
    return (
        code_units.take(encoded.indices.to_numpy(), axis=0)
        .tobytes()
        .decode("utf-16-le")
    )


def _build_passages(
    words: Words, starts: np.ndarray, sizes: np.ndarray
) -> pa.LargeBinaryArray:
    """Build the passages of ``sizes`` words beginning at ``starts``, joined by single spaces."""
    joined_text = _join_with_spaces(words.strings, np.array([len(words)]))[0].as_py()
    offsets = arrays.lengths_to_offsets(words.sizes + 1)
    spans = zip(
        offsets[starts].tolist(), (offsets[starts + sizes] - 1).tolist(), strict=True
    )
    return pa.array(
        (joined_text[start:end] for start, end in spans),
        pa.large_binary(),
        size=len(starts),
    )


def _join_with_spaces(
    strings: pa.LargeBinaryArray, counts: np.ndarray
) -> pa.LargeBinaryArray:
    grouped = pa.LargeListArray.from_arrays(arrays.lengths_to_offsets(counts), strings)
    return pc.binary_join(grouped, pa.scalar(b" ", pa.large_binary()))


def _build_phrases(
    passages: pa.RecordBatch,
    row_indices: np.ndarray,
    word_offsets: np.ndarray | int,
    window_counts: np.ndarray,
    is_repeat: bool,
) -> pa.StructArray:
    return arrays.to_struct_array(
        shard=passages["shard"].take(row_indices),
        start=passages["start"].to_numpy()[row_indices] + word_offsets,
        windows=window_counts,
        is_repeat=np.full(len(row_indices), is_repeat),
    )
