"""Array arithmetic that tasks use to treat a whole batch of texts at once."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values. Different values stay different."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def ranges_to_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """For each of ``size`` positions, whether any of the ranges holds it."""
    depth = np.bincount(starts, minlength=size + 1)
    depth -= np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


def changes(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether it is the first or differs from the row before."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(
    *columns: np.ndarray, longest: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The first rows and lengths of the runs of equal rows, cut after every ``longest`` rows."""
    firsts = np.flatnonzero(changes(*columns))
    lengths = np.diff(firsts, append=len(columns[0]))
    if longest is None:
        return firsts, lengths
    pieces = -(-lengths // longest)
    firsts = np.repeat(firsts, pieces) + longest * concat_ranges(
        np.zeros_like(pieces), pieces
    )
    return firsts, np.diff(firsts, append=len(columns[0]))


def first_occurrence_indices(numbers: np.ndarray) -> np.ndarray:
    """Where each number first stands, given that they are handed out in order of appearance."""
    return np.flatnonzero(changes(np.maximum.accumulate(numbers)))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two bounds, the last of which is their number."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    filled = np.flatnonzero(np.diff(bounds))
    totals[filled] = np.add.reduceat(values, bounds[filled], dtype=totals.dtype)
    return totals


def to_list_array(owners: np.ndarray, values: pa.Array, size: int) -> pa.ListArray:
    """One list for each of ``size`` rows, from values in the order of the rows that own them."""
    bounds = lengths_to_offsets(np.bincount(owners, minlength=size))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**columns: pa.Array | np.ndarray) -> pa.StructArray:
    """The columns as one array of structs."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fields(rows: pa.StructArray) -> Iterator[tuple[str, pa.Array]]:
    """The names and values of the fields of structs."""
    return zip(rows.type.names, rows.flatten(), strict=True)


def to_binary_array(
    data: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """The bytes between each two bounds as one value, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of text or binary values end to end, and their bounds. Null counts as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, positions, data = filled.buffers()
    bounds = np.frombuffer(positions, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices of about ``limit`` weight, which only a slice's last row may exceed."""
    firsts, _ = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*firsts.tolist(), len(weights)]))


def byte_sizes(values: pa.Array) -> np.ndarray:
    """The bytes in each text, binary value or list of numbers."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return lengths.astype(np.int64) * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


class SortedHashIndex:
    """A sorted array of distinct, evenly spread hashes that is searched in constant time.

    A directory says where the hashes with the same leading bits begin.
    """

    def __init__(self, hashes: np.ndarray):
        bits = max(16, len(hashes).bit_length() + 1)
        self._shift = np.uint64(64 - bits)
        slots = (hashes >> self._shift).view(np.int64)
        self._directory = lengths_to_offsets(
            np.bincount(slots, minlength=1 << bits)
        ).astype(np.int32)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted hash, or -1."""
        positions = self._directory.take((wanted >> self._shift).view(np.int64)).astype(
            np.int64
        )
        found = self._hashes.take(positions)
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            positions[behind] += 1
            found[behind] = self._hashes[positions[behind]]
            behind = behind[found[behind] < wanted[behind]]
        return np.where(
            (found == wanted) & (positions < len(self._hashes) - 1), positions, -1
        )
