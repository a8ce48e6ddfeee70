"""Executor-side near-duplicate detection: sketching, similarity estimation and verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa

from tallylake.llm import arrays, tasks
from tallylake.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    compute_band_keys,
    get_band_index,
    may_reach_threshold,
)

_SKETCH_SCHEMA = "n_shingles long, registers binary, buckets array<long>"
SKETCH_WITH_DIGEST_SCHEMA = f"{_SKETCH_SCHEMA}, digest binary"
SKETCH_WITH_SHINGLES_SCHEMA = f"{_SKETCH_SCHEMA}, shingles binary"

_EDGE_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64()})


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``least_percent``."""

    shingle_words: int
    least_percent: int

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.least_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent"
            )

    def sketch_with_digest(self, texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets.of(texts, self.shingle_words)
        return arrays.to_struct_array(**self._sketch(sets), digest=sets.digests())

    def sketch_with_set(self, texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets.of(texts, self.shingle_words)
        return arrays.to_struct_array(**self._sketch(sets), shingles=sets.packed())

    def estimate(
        self, left: pa.Array, right: pa.Array, *sizes: pa.Array
    ) -> pa.StructArray:
        """Flag the pairs that may reach the threshold, given their sketches and set sizes."""
        sketches = map(_unpack_registers, (left, right))
        passes = may_reach_threshold(
            self.least_percent / 100, *sketches, *(n.to_numpy() for n in sizes)
        )
        return arrays.to_struct_array(passes=passes)

    def verify(self, left: pa.Array, right: pa.Array) -> pa.StructArray:
        """Flag the pairs of shingle sets whose exact Jaccard similarity meets the threshold."""
        left_sets = ShingleSets.unpacked(left)
        right_sets = ShingleSets.unpacked(right)
        overlaps = (
            np.intersect1d(left_sets[i], right_sets[i], assume_unique=True)
            for i in range(len(left))
        )
        n_shared = np.fromiter(map(len, overlaps), np.int64)
        return arrays.to_struct_array(
            passes=self._suffices(n_shared, left_sets.sizes + right_sets.sizes)
        )

    def bridges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        """Yield edges between component labels, from rows sorted by ``bucket`` and ``meeting``."""
        groups = tasks.iter_groups(batches, "bucket", "meeting")
        for edges in batched(
            (edge for group in groups for edge in self._span(group)), 10_000
        ):
            yield pa.array(edges, _EDGE_TYPE)

    def _span(self, group: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the matches within one tile or between two.

        A pair is compared only in the first band it shares, and only while its labels differ.
        """
        labels = group["label"].to_numpy().copy()
        tiles = group["tile"].to_numpy()
        sets = ShingleSets.unpacked(group["shingles"])
        registers = _unpack_registers(group["registers"])
        band_keys = group["buckets"].flatten().to_numpy().reshape(len(group), -1)
        earlier_keys = band_keys[:, : get_band_index(group["bucket"][0].as_py())]
        sides = np.arange(len(group)) if group["is_one_tile"][0].as_py() else tiles

        for i in range(len(group) - 1):
            is_candidate = (labels[i:] != labels[i]) & (sides[i:] != sides[i])
            candidates = i + np.flatnonzero(is_candidate)
            candidates = candidates[
                (earlier_keys[candidates] != earlier_keys[i]).all(axis=1)
            ]
            if len(candidates):
                pairs = (
                    registers[i],
                    registers[candidates],
                    sets.sizes[i],
                    sets.sizes[candidates],
                )
                candidates = candidates[
                    may_reach_threshold(self.least_percent / 100, *pairs)
                ]
            if len(candidates):
                n_shared = sets.shared_with(sets[i], candidates)
                matches = candidates[
                    self._suffices(n_shared, sets.sizes[i] + sets.sizes[candidates])
                ]
                for label in set(labels[matches].tolist()):
                    labels[labels == label] = labels[i]
                    yield int(labels[i]), label

    def _sketch(self, sets: ShingleSets) -> dict[str, pa.Array | np.ndarray]:
        registers = sets.registers()
        row_offsets = np.arange(len(sets.bounds), dtype=np.int32)
        band_keys = compute_band_keys(registers, self.least_percent / 100)
        return {
            "n_shingles": sets.sizes,
            "registers": arrays.to_binary_array(
                registers, registers.strides[0] * row_offsets
            ),
            "buckets": pa.ListArray.from_arrays(
                band_keys.shape[1] * row_offsets, band_keys.ravel()
            ),
        }

    def _suffices(self, n_shared: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * n_shared >= self.least_percent * (size_sums - n_shared)


def _unpack_registers(packed: pa.Array) -> np.ndarray:
    return arrays.to_bytes_and_offsets(packed)[0].view(np.uint16).reshape(-1, BUCKETS)
