"""Count tokens with batch encoding, returning only the lengths from the Python worker."""

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallylake.llm import arrays, tasks
from tallylake.llm.vocabulary import (
    PieceCache,
    Pieces,
    TokenizerFile,
    respects_piece_boundaries,
)

# An encoding uses about 100 times the memory of its text, so limit the input size of each call.
_CHARACTERS_PER_CALL = 32 * 1024


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    batch_bytes: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the counts of the tokenizer's own library.

    Rows are rebatched by byte size. For a byte-level tokenizer, texts are split at every boundary
    that no token can cross, so long texts need no more memory than short ones and repeated pieces
    are encoded once. Other tokenizers may normalize across those boundaries, so they receive
    whole texts. No BOS or EOS tokens are added and nothing is truncated.

    Null and empty texts have zero bytes and tokens. Every row is preserved, including duplicates,
    and other columns are kept unless they share a name with an output column. No shuffle occurs.

    Args:
        tokenizer_path: Path to a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file.
        text: Name of the column to tokenize.
        batch_bytes: Approximate bytes of text to process at a time.
    """
    file = TokenizerFile.read(tokenizer_path)
    if file.suffix not in _ENCODERS:
        raise ValueError(f"A tokenizer's file must end in {' or '.join(_ENCODERS)}")
    broadcast_file = docs.sparkSession.sparkContext.broadcast(file)

    def count_batch(texts: pa.Array) -> pa.StructArray:
        counts = token_counter(broadcast_file.value).count(texts)
        return arrays.to_struct_array(n_bytes=arrays.byte_sizes(texts), n_tokens=counts)

    return tasks.with_arrow_columns(
        docs, count_batch, [text], "n_bytes long, n_tokens long", batch_bytes
    )


class TokenCounter:
    """Counts the tokens in each text of a batch."""

    def __init__(self, file: TokenizerFile):
        self._encode = _ENCODERS[file.suffix](file.content)
        self._may_split = file.suffix == ".json" and respects_piece_boundaries(
            json.loads(file.content)
        )
        self._memory = PieceCache(self._lengths, pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self._may_split:
            return np.array(self._lengths(texts.fill_null("").to_pylist()), np.int64)
        pieces = Pieces.of(texts)
        token_counts = self._memory.results(pieces.distinct).to_numpy()
        return arrays.segment_sums(token_counts[pieces.order], pieces.bounds)

    def _lengths(self, texts: list[str]) -> list[int]:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        chunks = arrays.slice_by_weight(sizes, _CHARACTERS_PER_CALL)
        return [
            len(tokens) for chunk in chunks for tokens in self._encode(texts[chunk])
        ]


@lru_cache(maxsize=1)
def token_counter(file: TokenizerFile) -> TokenCounter:
    """Return a token counter, cached per process for reuse across tasks."""
    return TokenCounter(file)


def _json_encoder(content: bytes) -> Callable[[list[str]], list]:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def _sentencepiece_encoder(content: bytes) -> Callable[[list[str]], list]:
    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1)


_ENCODERS = {".json": _json_encoder, ".model": _sentencepiece_encoder}
