"""Linear-time byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of its own bytes. Each prefix of a word therefore has a unique last token: among the
tokens that end there, the one that is compatible with the last token of the preceding prefix.
"""

import codecs
import json
import math
import re
from array import array
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from tallylake.llm import arrays, tasks
from tallylake.llm.vocabulary import (
    PieceCache,
    Pieces,
    TokenizerFile,
    respects_piece_boundaries,
)

_BATCH_BYTES = 2 * 1024 * 1024
_PAIR_CACHE_SIZE = 1 << 17
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# The vocabulary maps printable bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), 0x100)
)
_BYTE_TO_UNICODE = str.maketrans(
    {byte: codepoint for codepoint, byte in _CODEPOINT_TO_BYTE.items()}
)
_ALPHABET = bytes(range(0x100)).decode("latin-1").translate(_BYTE_TO_UNICODE)

# Fast path: most pieces are Latin letters plus optional punctuation and can skip the pre-tokenizer.
_PLAIN_PIECE = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]{0,8})")


def encode(
    docs: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching the tokenizers library with ``add_special_tokens=False``.

    Special token strings in the text are encoded as those tokens. Null and empty texts produce
    no ids. Each input row produces one output row, including duplicates, and other columns are
    preserved unless they share the output column's name. No truncation or shuffle occurs.

    Args:
        tokenizer_path: Path to the ``.json`` file of a byte-level BPE tokenizer.
        text: The column to encode.
    """
    file = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        return arrays.to_struct_array(
            token_ids=byte_level_codec(file.value).encode(texts)
        )

    return tasks.with_arrow_columns(
        docs, encode_batch, [text], "token_ids array<int>", _BATCH_BYTES
    )


def decode(
    docs: DataFrame, tokenizer_path: str | None = None, ids: str = "token_ids"
) -> DataFrame:
    """Decode a column of token ids into a ``decoded`` column, keeping special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. Rows and other columns are handled as in ``encode``.
    """
    file = _broadcast_tokenizer(docs, tokenizer_path)

    def decode_batch(token_ids: pa.ListArray) -> pa.StructArray:
        return arrays.to_struct_array(
            decoded=byte_level_codec(file.value).decode(token_ids)
        )

    inputs = [col(ids).cast("array<long>")]
    return tasks.with_arrow_columns(
        docs, decode_batch, inputs, "decoded string", _BATCH_BYTES
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str | None = None, text: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single round trip to the Python worker."""
    file = _broadcast_tokenizer(docs, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        codec = byte_level_codec(file.value)
        token_ids = codec.encode(texts)
        return arrays.to_struct_array(
            token_ids=token_ids, decoded=codec.decode(token_ids)
        )

    schema = "token_ids array<int>, decoded string"
    return tasks.with_arrow_columns(
        docs, round_trip_batch, [text], schema, _BATCH_BYTES
    )


class PrefixEncoder:
    """Encodes single words using ranked BPE merges, each of which must join earlier tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self._ranks: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._made_at = {
            token: -1 for token_str, token in vocabulary.items() if len(token_str) == 1
        }
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            if token in self._made_at or not all(
                child in self._made_at for child in pair
            ):
                raise ValueError(
                    f"Merge {rank} must make a new token out of two earlier ones"
                )
            self._ranks[pair], self._halves[token], self._made_at[token] = (
                rank,
                pair,
                rank,
            )

        # A token is unreachable if BPE would not produce it from its own bytes.
        unreachable: set[int] = set()
        for token, pair in self._halves.items():
            if not (
                unreachable.isdisjoint(pair)
                and self._stay_apart(*pair, self._made_at[token])
            ):
                unreachable.add(token)
        self._suffixes = ahocorasick.Automaton()
        for token_str, token in vocabulary.items():
            if token in self._made_at and token not in unreachable:
                self._suffixes.add_word(token_str, (token, len(token_str)))
        self._suffixes.make_automaton()
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, word: str) -> list[int]:
        are_compatible = self._are_compatible
        last_tokens, sizes, prefix_len = [], [], 0
        for end, (token, size) in self._suffixes.iter(word):
            if end == prefix_len and (
                size > end or are_compatible(last_tokens[end - size], token)
            ):
                last_tokens.append(token)
                sizes.append(size)
                prefix_len += 1

        tokens, end = [], len(word) - 1
        while end >= 0:
            tokens.append(last_tokens[end])
            end -= sizes[end]
        return tokens[::-1]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge with rank below ``rank_limit`` crosses the token boundary.

        Undoes the merges that built the two tokens, latest first. At each step, the pair at the
        boundary must not have a merge that would have applied earlier. Ties go to the leftmost.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                left = self._halves[left][1]
                rank_limit = left_rank
            elif right_rank >= 0:
                right = self._halves[right][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False


class ByteLevelCodec:
    """Encodes and decodes batches of texts, using ``tokenizers`` only for pre-tokenization."""

    def __init__(self, config: dict):
        model = _validate_bpe_model(config)
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._encode_word = PrefixEncoder(model["vocab"], merges).encode
        self._encode_marks = lru_cache(256)(self._encode_word)
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._split_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._memory = PieceCache(partial(map, self._encode_piece), pa.large_binary())

        token_bytes = {
            token: token_str.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token_str, token in model["vocab"].items()
            if token_str not in self._special
        }
        token_bytes |= {
            token: token_str.encode() for token_str, token in self._special.items()
        }
        self._unknown = max(token_bytes) + 1
        decode_table = [
            token_bytes.get(token, b"") for token in range(self._unknown + 1)
        ]
        self._bytes = pa.array(decode_table, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = Pieces.of(texts)
        packed = self._memory.results(pieces.distinct)
        data, offsets = arrays.to_bytes_and_offsets(packed.take(pieces.order))
        text_offsets = (offsets[pieces.bounds] // 4).astype(np.int32)
        return pa.ListArray.from_arrays(text_offsets, data.view(np.int32))

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        tokens = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = np.where(tokens < 0, self._unknown, np.minimum(tokens, self._unknown))
        data, offsets = arrays.to_bytes_and_offsets(self._bytes.take(tokens))
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        texts = arrays.to_binary_array(
            data, offsets[arrays.lengths_to_offsets(counts)]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_piece(self, piece: str) -> bytes:
        tokens = []
        for part in self._split_special(piece):
            if part in self._special:
                tokens.append(self._special[part])
            elif plain_match := _PLAIN_PIECE.fullmatch(part):
                word, _ = codecs.charmap_decode(
                    plain_match[1].encode(), "strict", _ALPHABET
                )
                tokens += self._encode_word(word)
                tokens += self._encode_marks(plain_match[2])
            else:
                for word, _ in self._split_words(part):
                    tokens += self._encode_word(word)
        return array("i", tokens).tobytes()


def _validate_bpe_model(config: dict) -> dict:
    model = config["model"]
    is_plain_bpe = "merges" in model and not any(map(model.get, _UNSUPPORTED_OPTIONS))
    if not (is_plain_bpe and respects_piece_boundaries(config)):
        raise ValueError(
            "Only byte-level BPE without normalization can be encoded this way"
        )
    if not set(ByteLevel.alphabet()) <= model["vocab"].keys():
        raise ValueError("The vocabulary must have a token for every byte")
    return model


def _broadcast_tokenizer(docs: DataFrame, tokenizer_path: str | None) -> Broadcast:
    file = TokenizerFile.read(tokenizer_path)
    _validate_bpe_model(json.loads(file.content))
    return docs.sparkSession.sparkContext.broadcast(file)


@lru_cache(maxsize=1)
def byte_level_codec(file: TokenizerFile) -> ByteLevelCodec:
    """Return the codec for a tokenizer file, cached per process for reuse across tasks."""
    return ByteLevelCodec(json.loads(file.content))
