"""Detect and remove n-gram overlap between training documents and benchmark items."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallylake.llm import arrays, tasks
from tallylake.llm.words import WITHOUT_PUNCTUATION, Words
from tallylake.sources.storage import checkpoint

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    least_percent: int = 5,
    max_broadcast_text: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Add each document's ``text`` overlap with a benchmark of ``item_id`` and ``text`` rows.

    Text is split into words on non-alphanumeric ASCII characters, and A-Z are lowercased. Every
    n-gram of ``window`` words in an item is searched for, and shorter items are matched whole.
    The n-gram hashes are broadcast, each document's n-grams are looked up within its partition,
    and every hit is verified word by word. Documents are never shuffled.

    Null and empty texts have no words in either input. Items with a null id produce hits but
    aren't listed, and items that share an id count as one. Each document produces one row,
    including duplicates, and other columns are preserved unless they share an output column's name.

    Args:
        window: The n-gram size in words.
        least_percent: Minimum percentage of matched words for a document to be contaminated.
        max_broadcast_text: Maximum bytes of items per broadcast. The index is about twelve times
            as large. Larger benchmarks are split into chunks, with one pass per chunk.

    Returns:
        ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings, ``hit_spans`` as end-exclusive
        UTF-8 byte offsets, and ``contaminated``.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    empty_hits = {
        "item_ids": array().cast("array<string>"),
        "hit_spans": array().cast(_SPANS_TYPE),
    }
    overlap_df = docs.withColumns(empty_hits)
    for i, items in enumerate(_split_benchmark(benchmark, max_broadcast_text)):
        overlap_df = _accumulate_hits(
            checkpoint(overlap_df) if i else overlap_df, _NgramIndex(items, window)
        )
    meets_threshold = 100 * col("n_hit") >= least_percent * col("n_words")
    return overlap_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that ``find_overlap`` flags as contaminated, leaving all columns unchanged."""
    overlap_df = find_overlap(tasks.pack_rows(docs), benchmark, **options)
    return overlap_df.filter("NOT contaminated").select("row.*")


def remove_overlap(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Remove the spans reported by ``find_overlap`` from ``text``, keeping all rows."""
    overlap_df = find_overlap(tasks.pack_rows(docs), benchmark, **options)
    cleaned_df = tasks.with_arrow_columns(
        overlap_df, _remove_spans, ["text", "hit_spans"], "text string"
    )
    return tasks.unpack_rows(cleaned_df, "text")


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield items in chunks of at most ``max_bytes``. Only a single-item chunk may be larger."""
    items = benchmark.select(col("item_id").cast("string"), "text").filter("text <> ''")
    total_bytes = F.sum(octet_length(concat_ws("", "item_id", "text")))
    pending = [(items.distinct(), 0)]
    while pending:
        chunk, depth = pending.pop()
        chunk_bytes, count = chunk.agg(total_bytes, F.count("*")).first()
        if count <= 1 or chunk_bytes <= max_bytes:
            yield chunk.toArrow()
        else:
            n_buckets = min(count, math.ceil(1.1 * chunk_bytes / max_bytes))
            bucket = pmod(xxhash64(lit(depth), "item_id", "text"), n_buckets)
            pending += [
                (chunk.filter(bucket == i), depth + 1) for i in range(n_buckets)
            ]


class _NgramIndex:
    """Index of distinct benchmark n-grams: their hashes, words and the items containing them."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"], WITHOUT_PUNCTUATION)
        starts, hashes = words.shingles(window)
        order = np.argsort(hashes, kind="stable")
        starts, hashes = starts[order], hashes[order]
        item_indices = words.owners[starts]
        sizes = np.minimum(words.counts[item_indices], window)

        is_new = arrays.changes(hashes, sizes)
        candidates = np.flatnonzero(~is_new)
        is_new[candidates] = ~_ngrams_equal(
            words.strings,
            starts[candidates],
            words.strings,
            starts[candidates - 1],
            sizes[candidates],
        )
        is_new_posting = is_new | arrays.changes(item_indices)
        self._words = words.strings
        self._item_ids = items["item_id"].combine_chunks()
        self._starts = starts[is_new].astype(np.int32)
        self._sizes = sizes[is_new].astype(np.int32)
        self._items = item_indices[is_new_posting].astype(np.int32)
        self._item_bounds = _group_offsets(is_new[is_new_posting])
        self._window_bounds = _group_offsets(arrays.changes(hashes[is_new]))
        self._hashes = arrays.SortedHashIndex(hashes[arrays.changes(hashes)])
        self._different_sizes = np.unique(sizes).tolist()

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return the start word and size of each matched n-gram, and the item ids per text."""
        starts = [np.zeros(0, np.int64)]
        ngrams = [np.zeros(0, np.int64)]
        for size in self._different_sizes:
            verified_starts, verified_ngrams = self._verified(words, size)
            starts.append(verified_starts)
            ngrams.append(verified_ngrams)
        starts = np.concatenate(starts)
        ngrams = np.concatenate(ngrams)

        text_indices, distinct_ngrams = _distinct_pairs(words.owners[starts], ngrams)
        text_indices, postings = _explode_groups(
            text_indices, distinct_ngrams, self._item_bounds
        )
        text_indices, item_indices = _distinct_pairs(
            text_indices, self._items[postings]
        )
        item_ids = arrays.to_list_array(
            text_indices, self._item_ids.take(item_indices), len(words.counts)
        )
        return starts, self._sizes[ngrams], item_ids

    def _verified(self, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
        positions = self._hashes.find(words.window_hashes(size))
        hits = np.flatnonzero(positions >= 0)
        starts, ngrams = _explode_groups(hits, positions[hits], self._window_bounds)
        is_valid = starts + size <= words.bounds[words.owners[starts] + 1]
        is_valid &= self._sizes[ngrams] == size
        starts = starts[is_valid]
        ngrams = ngrams[is_valid]
        if not len(starts):
            return starts, ngrams
        is_match = _ngrams_equal(
            words.strings,
            starts,
            self._words,
            self._starts[ngrams],
            self._sizes[ngrams],
        )
        return starts[is_match], ngrams[is_match]


def _accumulate_hits(docs: DataFrame, index: _NgramIndex) -> DataFrame:
    """Merge the hits from one index into each document's existing hits."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def compute_overlap(
        texts: pa.Array, spans: pa.ListArray, existing_ids: pa.ListArray
    ) -> pa.StructArray:
        words = Words(texts, WITHOUT_PUNCTUATION)
        starts, sizes, new_ids = broadcast_index.value.occurrences(words)
        is_hit = arrays.ranges_to_mask(starts, sizes, len(words)) | _span_word_mask(
            words, spans
        )
        id_lists = zip(existing_ids.to_pylist(), new_ids.to_pylist(), strict=True)
        item_ids = [sorted({*existing, *new} - {None}) for existing, new in id_lists]
        return arrays.to_struct_array(
            n_words=words.counts,
            n_hit=arrays.segment_sums(is_hit, words.bounds),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            hit_spans=words.byte_spans(is_hit),
        )

    return tasks.with_arrow_columns(
        docs, compute_overlap, ["text", "hit_spans", "item_ids"], _OVERLAP_SCHEMA
    )


def _span_word_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    flat_spans = spans.flatten()
    if not len(flat_spans):
        return np.zeros(len(words), bool)
    text_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    starts, ends = (
        words.at(text_indices, flat_spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    return arrays.ranges_to_mask(starts, ends - starts, len(words))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    cleaned = texts.cast(pa.large_binary()).to_pylist()
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            starts = [0, *(span["end"] for span in row_spans)]
            ends = [*(span["start"] for span in row_spans), None]
            cleaned[row] = b"".join(
                cleaned[row][a:b] for a, b in zip(starts, ends, strict=True)
            )
    return arrays.to_struct_array(text=pa.array(cleaned, pa.large_binary()))


def _ngrams_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Compare pairs of n-grams from two word arrays and return a mask of exact matches."""
    differs = pc.not_equal(
        left.take(arrays.concat_ranges(left_starts, sizes)),
        right.take(arrays.concat_ranges(right_starts, sizes)),
    )
    return (
        arrays.segment_sums(
            differs.to_numpy(zero_copy_only=False), arrays.lengths_to_offsets(sizes)
        )
        == 0
    )


def _group_offsets(is_group_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_group_start), len(is_group_start)).astype(
        np.int32
    )


def _explode_groups(
    rows: np.ndarray, groups: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with every index in its group's offset range."""
    counts = offsets[groups + 1] - offsets[groups]
    return np.repeat(rows, counts), arrays.concat_ranges(offsets[groups], counts)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first << 32) + second), 1 << 32)
