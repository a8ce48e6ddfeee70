"""Format conversations for training, with a loss mask and a list of their attachments."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallylake.llm import arrays, tasks
from tallylake.llm.chat_template import (
    PlaceholderExpansion,
    Flattener,
    parse_turns,
    parse_part,
    unescape,
)
from tallylake.llm.token_counts import token_counter
from tallylake.llm.vocabulary import TokenizerFile

_SEGMENT_SCHEMA = (
    "conv_id long, section long, segment long, n_turns long, formatted string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<kind: string, uri: string, turn: long, position: long, "
    "n_tokens: long>>, attachment_tokens long, n_tokens long"
)
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_BATCH_ROWS = 512


def format_conversations(
    turns: DataFrame,
    parts: str | None = None,
    trained_roles: Iterable[str] = ("assistant",),
    expansion: PlaceholderExpansion = PlaceholderExpansion(),
    tokenizer_path: str | None = None,
    section_turns: int | None = 4096,
    segment_characters: int = 4 * 1024 * 1024,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A typical conversation produces one row. Very long ones are split at turn boundaries, first
    into sections formatted by separate tasks, then into segments of bounded size. Order by
    ``section`` and ``segment`` to reassemble the conversation. Turns are shuffled once.

    Null texts, roles and parts are treated as empty. Rows with a null ``conv_id`` form one
    conversation. Rows with a null ``turn`` sort last, ties are broken by role and content, and
    duplicate rows become duplicate turns. Other columns are ignored.

    Args:
        parts: A column to use instead of ``text``: an array of structs with a ``type`` (text,
            image, audio or document) and any of ``text``, ``uri``, ``width``, ``height``,
            ``seconds`` and ``pages``.
        trained_roles: The roles whose text contributes to the loss.
        expansion: How many tokens attachment placeholders expand to.
        tokenizer_path: Tokenizer used to compute ``n_tokens``. If omitted, ``n_tokens`` is null.
        section_turns: Turn numbers per section. None keeps each conversation in one task.
        segment_characters: Segment length at which the next turn starts a new segment.

    Returns:
        ``conv_id``, ``section``, ``segment``, ``n_turns``, the ``formatted`` string, its
        ``loss_spans`` in code points, its ``attachments`` in placeholder order,
        their ``attachment_tokens``, and ``n_tokens`` with all placeholders expanded.
    """
    parts_col = col(parts) if parts else array(struct(col("text").alias("text")))
    sorted_df = (
        turns.select(
            col("conv_id").cast("long").alias("conv_id"),
            _section_index(section_turns).alias("section"),
            col("turn").cast("long").alias("turn"),
            coalesce("role", lit("")).alias("role"),
            parts_col.alias("parts"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "parts"
        )
    )
    file = TokenizerFile.read(tokenizer_path) if tokenizer_path else None
    tokenizer = turns.sparkSession.sparkContext.broadcast(file)
    roles = frozenset(trained_roles)
    row_type = to_arrow_type(StructType.fromDDL(_SEGMENT_SCHEMA))

    def iter_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Flattener]]:
        for key, rows in groupby(_rows(batches), itemgetter("conv_id", "section")):
            segment_index = 0
            flattener = Flattener(expansion, roles)
            for row in rows:
                if flattener.length >= segment_characters:
                    yield (*key, segment_index), flattener
                    segment_index = segment_index + 1
                    flattener = Flattener(expansion, roles)
                content = [parse_part(part) for part in row["parts"] or () if part]
                flattener.add_turn(row["turn"], row["role"], content)
            yield (*key, segment_index), flattener

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        buffer, buffered_chars = [], 0
        for key, flattener in iter_segments(batches):
            buffer.append((key, flattener))
            if (
                buffered_chars := buffered_chars + flattener.length
            ) >= tasks.SLICE_BYTES:
                yield pa.array(_build_segment_rows(buffer, tokenizer.value), row_type)
                buffer, buffered_chars = [], 0
        yield pa.array(_build_segment_rows(buffer, tokenizer.value), row_type)

    return tasks.map_partitions(sorted_df, format_partition, _SEGMENT_SCHEMA)


def compute_conversation_digests(
    segments: DataFrame, are_together: bool = False
) -> DataFrame:
    """Compute content digests of formatted conversations for validation against the source.

    ``turns_sha256`` covers the role, a newline, the content and a newline for each turn.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Partial digests
    can't be merged, so each conversation streams through one task, a segment at a time.

    Args:
        segments: The output of ``format_conversations``.
        are_together: Whether each conversation is already in one partition. Skips the shuffle.
    """
    df = segments.select("conv_id", "section", "segment", "formatted", "loss_spans")
    df = df if are_together else df.repartition("conv_id")
    row_type = to_arrow_type(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructArray]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        results = ((conv_id, *_compute_digest(rows)) for conv_id, rows in conversations)
        for batch in batched(results, _BATCH_ROWS):
            yield pa.array(batch, row_type)

    sorted_df = df.sortWithinPartitions("conv_id", "section", "segment")
    return tasks.map_partitions(sorted_df, digest_partition, _DIGEST_SCHEMA)


def _section_index(section_turns: int | None) -> Column:
    if section_turns is None:
        return lit(0).cast("long")
    return coalesce(expr(f"CAST(turn AS BIGINT) div {section_turns}"), lit(2**63 - 1))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _build_segment_rows(
    segments: list[tuple[tuple, Flattener]], file: TokenizerFile | None
) -> list[tuple]:
    token_counts = (
        _count_text_tokens([segment for _, segment in segments], file)
        if file
        else [None] * len(segments)
    )
    rows = []
    for (key, segment), text_tokens in zip(segments, token_counts, strict=True):
        attachment_tokens = sum(attachment[-1] for attachment in segment.attachments)
        total = (
            None
            if text_tokens is None
            else text_tokens + 2 * segment.n_turns + attachment_tokens
        )
        content = (
            segment.n_turns,
            segment.formatted(),
            segment.loss_spans,
            segment.attachments,
        )
        rows.append((*key, *content, attachment_tokens, total))
    return rows


def _count_text_tokens(segments: list[Flattener], file: TokenizerFile) -> list[int]:
    texts = pa.array(
        [text for segment in segments for text in segment.plain_texts], pa.string()
    )
    counts = np.array([len(segment.plain_texts) for segment in segments], np.int64)
    return arrays.segment_sums(
        token_counter(file).count(texts), arrays.lengths_to_offsets(counts)
    ).tolist()


def _compute_digest(segments: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        formatted = segment["formatted"]
        formatted_chars += len(formatted)
        for role, content in parse_turns(formatted):
            n_turns += 1
            turns_hash.update(f"{role}\n{content}\n".encode())
        for span in segment["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
