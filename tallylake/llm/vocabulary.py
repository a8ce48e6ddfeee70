"""Load tokenizer files and split texts at boundaries that do not affect tokenization."""

import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Tokenizers are broadcast, so cap their size. A million-token vocabulary is well below this limit.
MAX_TOKENIZER_BYTES = 128 * 1024 * 1024

_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32

# Pairs of byte classes: no token spans a byte of the first class followed by one of the second.
_SPLIT_BOUNDARIES = (
    (bytes(range(0x21, 0x100)), string.whitespace.encode()),
    (string.ascii_letters.encode(), b"!,.:;?"),
)

# Lookup tables from each byte to a bitmask of the boundaries it can precede or follow, respectively.
_BEFORE_SEAMS, _AFTER_SEAMS = (
    bytes(
        sum((byte in byte_class) << bit for bit, byte_class in enumerate(classes))
        for byte in range(0x100)
    )
    for classes in zip(*_SPLIT_BOUNDARIES, strict=True)
)

# The two- or three-byte UTF-8 encoding of each non-ASCII whitespace character, as an integer.
_MULTIBYTE_SPACES = [
    int.from_bytes(character.encode())
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, sent to executors instead of its path."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer, or set TOKENIZER_DIR")
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        if file.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{file} is too large to be a tokenizer")
        return cls(file.suffix, file.read_bytes())


def respects_piece_boundaries(config: dict) -> bool:
    """Check that no token or rule in a tokenizer's JSON config can cross a piece boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_split_safe_token, config.get("added_tokens") or ()))
    )


def _is_split_safe_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not is_context_sensitive
        and len(Pieces.of(pa.array([token["content"]])).order) <= 1
    )


@dataclass(frozen=True)
class Pieces:
    """Texts split where whitespace follows a visible character or punctuation follows a letter.

    Attributes:
        distinct: The unique pieces.
        order: All pieces in text order, as indices into ``distinct``.
        bounds: The start offset of each text in ``order``, followed by the final end offset.
    """

    distinct: pa.LargeBinaryArray
    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Pieces":
        data, text_offsets = arrays.to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        before, after = (
            np.frombuffer(data.tobytes().translate(table), np.uint8)
            for table in (_BEFORE_SEAMS, _AFTER_SEAMS)
        )
        is_boundary[1:-1] = before[:-1] & after[1:]
        after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data > 0x7F))
        suffixes = data[after_multibyte[:, None] - [3, 2, 1]] @ [1 << 16, 1 << 8, 1]
        is_space = np.isin(suffixes, _MULTIBYTE_SPACES) | np.isin(
            suffixes & 0xFFFF, _MULTIBYTE_SPACES
        )
        is_boundary[after_multibyte[is_space]] = False
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = arrays.to_binary_array(data, piece_offsets).dictionary_encode()
        order = pieces.indices.to_numpy()
        return cls(
            pieces.dictionary, order, np.searchsorted(piece_offsets, text_offsets)
        )


class PieceCache:
    """Caches a function's results for the first short pieces seen, which tend to be common ones.

    Entries are stored in Arrow arrays, which use a quarter of the memory of a dict.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._pieces = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def results(self, pieces: pa.LargeBinaryArray) -> pa.Array:
        # Look up the cached pieces in the input, which needs a smaller hash table than the reverse.
        positions = pc.index_in(self._pieces, pieces)
        is_cached = np.zeros(len(pieces), bool)
        is_cached[positions.drop_null()] = True
        missing = pieces.filter(~is_cached)
        texts = missing.cast(pa.large_string()).to_pylist()
        computed = pa.array(self._compute(texts), self._results.type)

        results = pa.concat_arrays(
            [self._results.filter(positions.is_valid()), computed]
        )
        order = np.empty(len(pieces), np.int64)
        order[np.append(positions.drop_null(), np.flatnonzero(~is_cached))] = np.arange(
            len(pieces)
        )
        if (free_slots := _MAX_CACHED_PIECES - len(self._pieces)) > 0:
            to_cache = np.flatnonzero(
                arrays.byte_sizes(missing) <= _MAX_CACHED_PIECE_BYTES
            )[:free_slots]
            self._pieces = pa.concat_arrays([self._pieces, missing.take(to_cache)])
            self._results = pa.concat_arrays([self._results, computed.take(to_cache)])
        return results.take(order)
