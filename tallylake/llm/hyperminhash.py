"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog space", 2017).

A shingle's hash selects a bucket. For the minimum hash in each bucket, a 16-bit register stores
the number of leading zeros and the ten bits after the first set bit.
"""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallylake.llm import arrays
from tallylake.llm.words import LOWER_CASE, Words

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS
_MANTISSA_BITS = 10

# The number of hash bits after the bucket prefix that a double can represent exactly.
_VALUE_BITS = 53

# The number of hash bits in an LSH band key. The higher bits hold the band index.
_KEY_BITS = 55

# The acceptable probability that two sets exactly at the threshold share no band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5

# A pair is still verified if its estimate is up to this many standard errors below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of shingle hashes, stored as one flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        words = Words(texts, LOWER_CASE)
        starts, hashes = words.shingles(shingle_words)
        for doc_hashes in np.split(hashes, np.searchsorted(starts, words.bounds[1:-1])):
            doc_hashes.sort()
        is_first = arrays.changes(hashes, words.owners[starts])
        return cls(hashes[is_first], np.searchsorted(starts[is_first], words.bounds))

    @classmethod
    def unpacked(cls, packed: pa.Array) -> "ShingleSets":
        data, offsets = arrays.to_bytes_and_offsets(packed)
        return cls(data.view(np.uint64), offsets // 8)

    def packed(self) -> pa.Array:
        """Serialize each set as one binary value."""
        return arrays.to_binary_array(self.hashes, 8 * self.bounds)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.bounds[number] : self.bounds[number + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        return pa.array(
            [xxhash.xxh3_128_digest(self[i]) for i in range(len(self.sizes))]
        )

    def registers(self) -> np.ndarray:
        """Return one row of registers per set, where zero marks an empty bucket."""
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)
        buckets = (self.hashes >> (64 - _BUCKET_BITS)).view(np.int64)
        min_indices = np.flatnonzero(arrays.changes(buckets, set_ids))
        values = self.hashes[min_indices] << _BUCKET_BITS >> (64 - _VALUE_BITS)
        fractions, exponents = np.frexp(values.view(np.int64))
        leading_zeros = _VALUE_BITS - exponents
        mantissas = np.ldexp(fractions, _MANTISSA_BITS + 1).astype(np.int32) % (
            1 << _MANTISSA_BITS
        )
        registers = np.zeros((len(self.sizes), BUCKETS), np.uint16)
        registers[set_ids[min_indices], buckets[min_indices]] = (
            leading_zeros + 1
        ) << _MANTISSA_BITS | mantissas
        return registers

    def shared_with(self, query: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return the intersection size of each selected set with a sorted, non-empty query set."""
        hashes = self.hashes[
            arrays.concat_ranges(self.bounds[set_ids], self.sizes[set_ids])
        ]
        is_shared = query.take(np.searchsorted(query, hashes), mode="clip") == hashes
        return arrays.segment_sums(
            is_shared, arrays.lengths_to_offsets(self.sizes[set_ids])
        )


def compute_band_keys(registers: np.ndarray, threshold: float) -> np.ndarray:
    """Return one LSH key per band for each sketch, in ascending order.

    Sets at the similarity threshold share at least one key with high probability.
    """
    rows_per_band = _choose_rows_per_band(threshold)
    bands = np.arange(BUCKETS // rows_per_band)
    densified = _densify(registers)
    keys = np.zeros((len(registers), len(bands)), np.uint64)
    for row in range(rows_per_band):
        keys = (
            keys * arrays.GOLDEN_RATIO_64
            + densified[:, row : len(bands) * rows_per_band : rows_per_band]
        )
    return bands << _KEY_BITS | (arrays.mix64(keys) >> (64 - _KEY_BITS)).view(np.int64)


def get_band_index(key: int) -> int:
    return key >> _KEY_BITS


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and occupied bucket count for sketch pairs of non-empty sets."""
    n_occupied = np.count_nonzero(left | right, axis=-1)
    n_matches = np.count_nonzero(left == right, axis=-1) - (BUCKETS - n_occupied)
    return (
        n_matches - expected_collisions(left_sizes, right_sizes)
    ) / n_occupied, n_occupied


def may_reach_threshold(
    threshold: float, left: np.ndarray, right: np.ndarray, *sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the candidate pairs to verify, given their sketches and set sizes."""
    estimates, n_occupied = estimate_jaccard(left, right, *sizes)
    std_error = np.sqrt(threshold * (1 - threshold) / n_occupied)
    return estimates >= threshold - _MARGIN * std_error - 1 / n_occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum is exponentially distributed, with the elements per bucket as its rate. Two
    minima collide within a register's resolution, which averages ``ln 2 / 1024`` of the value.
    """
    rate = (left_sizes + right_sizes) / BUCKETS
    balance = left_sizes / BUCKETS * right_sizes / BUCKETS / rate**2
    resolution = np.log(2) / (1 << _MANTISSA_BITS)
    return BUCKETS * resolution * balance * (1 - (1 + rate) * np.exp(-rate))


@cache
def _choose_rows_per_band(threshold: float) -> int:
    def false_negative_rate(rows: int) -> float:
        return (1 - threshold**rows) ** (BUCKETS // rows)

    return max(
        (
            rows
            for rows in range(1, 33)
            if false_negative_rate(rows) <= _MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe order.

    Otherwise all short texts would collide in their empty bands.
    """
    densified = registers.copy()
    sketch_ids, empty_buckets = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for probes in _densification_order():
        if not len(empty_buckets):
            break
        densified[sketch_ids, empty_buckets] = values = registers[
            sketch_ids, probes[empty_buckets]
        ]
        sketch_ids = sketch_ids[values == 0]
        empty_buckets = empty_buckets[values == 0]
    return densified


@cache
def _densification_order() -> np.ndarray:
    ranks = arrays.mix64(
        np.arange(BUCKETS * BUCKETS, dtype=np.uint64) + arrays.GOLDEN_RATIO_64
    )
    return np.argsort(ranks.reshape(BUCKETS, BUCKETS), axis=0)
