"""Split a batch of texts into flat word arrays, and hash words and sliding windows of words."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallylake.llm import arrays

_SPACE = ord(" ")

# Hashing is vectorized, eight bytes at a time, for words up to this many bytes.
_SHORT_WORD_BYTES = 48
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if fold_case else table)


CASE_SENSITIVE = build_translation_table(rb"[\x20\x09-\x0D]", fold_case=False)
LOWER_CASE = build_translation_table(rb"[\x20\x09-\x0D]", fold_case=True)
WITHOUT_PUNCTUATION = build_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", fold_case=True
)


class Words:
    """The words of a batch of texts, indexed consecutively across texts. Null texts have no words.

    Attributes:
        sizes: The length of each word in bytes.
        bounds: The index of each text's first word, followed by the total word count.
        counts: The number of words in each text.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        translation_table: bytes = CASE_SENSITIVE,
    ):
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self._data = b" ".join([b"", *raw, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[0::2] + 1
        self._text_starts = 1 + arrays.lengths_to_offsets(
            np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        )
        self.sizes = boundaries[1::2] - boundaries[0::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.sizes)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.LargeBinaryArray:
        """The words as an Arrow binary array."""
        return arrays.to_binary_array(
            self._data.translate(None, b" "), arrays.lengths_to_offsets(self.sizes)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        first_block = self._leading_bytes(self._starts, self.sizes)
        hashes = arrays.mix64(
            first_block + self.sizes.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(self.sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = self.sizes[pending] - offset
            block = self._leading_bytes(self._starts[pending] + offset, remaining_bytes)
            hashes[pending] = arrays.mix64(hashes[pending] ^ block)
            pending = pending[remaining_bytes > 8]
        for i, start in zip(pending, self._starts[pending], strict=True):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._data[start : start + self.sizes[i]]
            )
        return hashes

    def endings(self, size: int) -> np.ndarray:
        """Return the last ``size`` bytes (at most seven) of each word as an integer."""
        suffix_sizes = np.minimum(self.sizes, size)
        return self._leading_bytes(
            self._starts + self.sizes - suffix_sizes, suffix_sizes
        ).view(np.int64)

    def byte_offsets(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset of each given word within its text."""
        return self._starts[word_indices] - self._text_starts[self.owners[word_indices]]

    def at(self, text_indices: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the first word starting at or after each byte offset into a text."""
        return np.searchsorted(
            self._starts, self._text_starts[text_indices] + byte_offsets
        )

    def window_counts(self, size: int) -> np.ndarray:
        """Return the number of windows of ``size`` words in each text."""
        return np.maximum(self.counts - size + 1, 0)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window that lies within a single text."""
        return arrays.concat_ranges(self.bounds[:-1], self.window_counts(size))

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the window starting at each word, even if it extends past the end of its text."""
        hashes = self.hashes.copy()
        for offset in range(1, min(size, len(self))):
            hashes *= arrays.GOLDEN_RATIO_64
            hashes[:-offset] += self.hashes[offset:]
        return arrays.mix64(hashes)

    def hashes_at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Compute ``window_hashes`` for the given windows only, which may differ in size."""
        hashes = self.hashes[starts]
        sizes = np.broadcast_to(sizes, len(starts))
        for offset in range(1, sizes.max(initial=0)):
            pending = sizes > offset
            hashes[pending] = (
                hashes[pending] * arrays.GOLDEN_RATIO_64
                + self.hashes[starts[pending] + offset]
            )
        return arrays.mix64(hashes)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle start indices and hashes. A shorter, non-empty text is one shingle."""
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < size))
        hashes = self.window_hashes(size)
        counts = self.window_counts(size)
        hashes[self.bounds[short_texts]] = self.hashes_at(
            self.bounds[short_texts], self.counts[short_texts]
        )
        counts[short_texts] = 1
        starts = arrays.concat_ranges(self.bounds[:-1], counts)
        return starts, hashes[starts]

    def repeated_windows(self, size: int) -> np.ndarray:
        """Return a mask of the words that start an exact duplicate of an earlier window."""
        starts = self.window_starts(size)
        hashes = self.window_hashes(size)
        word_ids = self.strings.dictionary_encode().indices.to_numpy()
        is_repeat = np.zeros(len(self), bool)
        # Only hash collisions (different windows with the same hash) need another pass.
        while len(starts):
            hash_ids = pa.array(hashes[starts]).dictionary_encode().indices.to_numpy()
            earliest = starts[arrays.first_occurrence_indices(hash_ids)[hash_ids]]
            is_later = starts != earliest
            starts = starts[is_later]
            earliest = earliest[is_later]
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, size)
            is_match = (windows[starts] == windows[earliest]).all(axis=1)
            is_repeat[starts[is_match]] = True
            starts = starts[~is_match]
        return is_repeat

    def stretches(
        self, mask: np.ndarray, max_length: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of selected words within a text."""
        word_indices = np.flatnonzero(mask)
        n_skipped = word_indices - np.arange(len(word_indices))
        run_starts, lengths = arrays.find_runs(
            n_skipped, self.owners[word_indices], longest=max_length
        )
        return word_indices[run_starts], lengths

    def byte_spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return the start and end byte offsets of each text's runs of selected words."""
        first_words, lengths = self.stretches(mask)
        last_words = first_words + lengths - 1
        spans = arrays.to_struct_array(
            start=self.byte_offsets(first_words),
            end=self.byte_offsets(last_words) + self.sizes[last_words],
        )
        return arrays.to_list_array(self.owners[first_words], spans, len(self.counts))

    def _leading_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return uint64_view[starts] & _BYTE_MASKS.take(sizes, mode="clip")
