"""Detect and mask PII using regex patterns, validators and context-based confidence scores."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallylake.llm import arrays, tasks

_BATCH_BYTES = 4 * 1024 * 1024
_CONTEXT_CHARACTERS = 40
_CONTEXT_BOOST = 0.3
_CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number identifies an object rather than a person.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)

# Maps each IBAN length to the country codes that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_LETTERS = re.compile(r"[^\W\d_]+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Attributes:
        kind: Entity type of the spans. Its uppercase form is used as the mask.
        pattern: Regex whose leftmost, non-overlapping matches are the candidate spans.
        trace: RE2 prefilter that must match any text containing a span; other texts are skipped.
        is_valid: Validates a candidate. Failures are dropped without retrying a shorter match.
        score: Base confidence score of a valid span, before context adjustment.
        context: Space-separated words that boost the score when they appear nearby.
        is_fallback: Whether to skip spans already fully covered by earlier recognizers.
    """

    kind: str
    pattern: str
    trace: str
    is_valid: Callable[[str], bool]
    score: float
    context: str
    is_fallback: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _score(self, text: str, start: int, end: int) -> float:
        left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
        nearby_words = set(
            _LETTERS.findall(
                f"{left_context} {text[end : end + _CONTEXT_CHARACTERS]}".lower()
            )
        )
        boost = 0 if nearby_words.isdisjoint(self.context.split()) else _CONTEXT_BOOST
        penalty = (
            0 if nearby_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS) else _CONTEXT_PENALTY
        )
        return round(min(1.0, self.score + boost - penalty), 2)


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def is_card_number(span: str) -> bool:
    """Return whether the span has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(span)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_iban(span: str) -> bool:
    """Return whether the span passes the IBAN length and mod-97 checks."""
    compact = span.replace(" ", "")
    digits = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(digits) % 97 == 1


def _build_iban_pattern() -> str:
    """Build the IBAN regex, using known country lengths to avoid consuming the following word."""
    country_patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_LENGTHS.items()
    )
    fallback_pattern = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return (
        rf"\b(?=[A-Z][A-Z][0-9])(?:{'|'.join([*country_patterns, fallback_pattern])})\b"
    )


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in span.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def _is_phone_number(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_random(span: str) -> bool:
    return len(set(span)) >= 10 and 2 <= len(_extract_digits(span)) < len(span) - 1


_CARD_CONTEXT_WORDS = "amex card carte credit debit karte mastercard tarjeta visa"
_HOST_CONTEXT_WORDS = "address client host ip ipv login server"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

# These base scores meet the default threshold even after the negative-context penalty.
CORE_RECOGNIZERS = (
    # (*SKIP) and the lookbehind do not affect the matches; they avoid rescanning long runs.
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        trace="@",
        is_valid=bool,
        score=0.9,
        context="contact email mail write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        trace=r"\.[0-9]+\.[0-9]",
        is_valid=_is_ipv4,
        score=0.7,
        context=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        trace=r"[0-9]([ -]?[0-9]){12}",
        is_valid=is_card_number,
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trace=r"\+[0-9]",
        is_valid=_is_phone_number,
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
    ),
)

# Recognizers with a base score below the default threshold need a nearby context word to reach it.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        _build_iban_pattern(),
        trace=r"[A-Z]{2}[0-9]{2}",
        is_valid=is_iban,
        score=0.8,
        context="account bank compte cuenta iban konto",
    ),
    # A primary account number (PAN) embedded in a longer digit run that is not itself a valid card.
    Recognizer(
        "pan",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        trace=r"[0-9]([ -]?[0-9]){16}",
        is_valid=is_card_number,
        score=0.6,
        context=_CARD_CONTEXT_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "tel",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}\b",
        trace=r"\([0-9]+\)",
        is_valid=_is_phone_number,
        score=0.6,
        context=_PHONE_CONTEXT_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "tel",
        r"\b[0-9]{2,4}(?:[ .-][0-9]{2,4}){2,4}\b",
        trace=r"[0-9][ .-][0-9]+[ .-][0-9]",
        is_valid=_is_phone_number,
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        trace=r"-[0-9]{2}-[0-9]{4}",
        is_valid=_is_social_security_number,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        trace=r":[0-9A-Fa-f]*:",
        is_valid=_is_ipv6,
        score=0.6,
        context=_HOST_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"""[=:] {0,3}["']?\K[A-Za-z0-9_+/-]{20,}={0,2}""",
        trace=r"""[=:] *["']?[A-Za-z0-9_+/-]{20}""",
        is_valid=_looks_random,
        score=0.3,
        context="apikey auth bearer credential key passwd password secret token",
        is_fallback=True,
    ),
)


def detect_pii(
    docs: DataFrame,
    text_column: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans`` with the ``kind``, ``start``, ``end`` and ``score`` of each detection.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by kind, in recognizer
    order, then by start offset; spans of different kinds may overlap. Null and empty texts have
    no spans, and runtime is linear in text length. Returns one row per input row, including
    duplicates. Other columns are preserved, but an existing ``pii_spans`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> pa.StructArray:
        spans_by_row = find_spans(texts, recognizers, min_score)
        span_lists = [spans_by_row.get(row, []) for row in range(len(texts))]
        return arrays.to_struct_array(
            pii_spans=pa.array(span_lists, pa.list_(_SPAN_TYPE))
        )

    schema = (
        "pii_spans array<struct<kind: string, start: long, end: long, score: double>>"
    )
    return tasks.with_arrow_columns(
        docs, detect_batch, [text_column], schema, _BATCH_BYTES
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    length: str | None = None,
) -> DataFrame:
    """Replace each span that ``detect_pii`` finds in ``text`` with a mask such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's mask. No rows are dropped. Null texts,
    texts without spans and all other columns are unchanged, except that the column named by
    ``length``, if given, is recomputed for modified texts.
    """

    def mask_batch(texts: pa.Array) -> pa.StructArray:
        spans_by_row = find_spans(texts, recognizers, min_score)
        has_spans = pa.array([row in spans_by_row for row in range(len(texts))])
        masked_texts = [
            _mask_spans(texts[row].as_py(), spans_by_row[row])
            for row in sorted(spans_by_row)
        ]
        updated_texts = pc.replace_with_mask(
            texts, has_spans, pa.array(masked_texts, texts.type)
        )
        return arrays.to_struct_array(text=updated_texts, is_changed=has_spans)

    schema = "text string, is_changed boolean"
    masked = tasks.with_arrow_columns(
        tasks.pack_rows(docs), mask_batch, ["text"], schema, _BATCH_BYTES
    )
    if length:
        row = col("row")
        updated_length = when(col("is_changed"), F.length("text")).otherwise(
            row[length]
        )
        masked = masked.withColumn("row", row.withField(length, updated_length))
    return tasks.unpack_rows(masked, "text")


def find_spans(
    texts: pa.Array,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> dict[int, list[Span]]:
    """Return the detected spans keyed by row index, omitting rows with no spans."""
    prefilter = "|".join(f"(?:{recognizer.trace})" for recognizer in recognizers)
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
    candidates = texts.take(row_indices)
    prefilter_hits = [
        pc.match_substring_regex(candidates, rec.trace).to_pylist()
        for rec in recognizers
    ]
    kinds = [recognizer.kind for recognizer in recognizers]

    spans_by_row = {}
    for i, (row, text) in enumerate(
        zip(row_indices.to_pylist(), candidates.to_pylist(), strict=True)
    ):
        applicable = [
            rec
            for rec, hits in zip(recognizers, prefilter_hits, strict=True)
            if hits[i]
        ]
        if spans := _find_text_spans(text, applicable, min_score):
            spans_by_row[row] = sorted(
                spans, key=lambda span: (kinds.index(span.kind), span.start)
            )
    return spans_by_row


def _find_text_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    spans, is_covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in recognizer.spans(text):
            is_redundant = recognizer.is_fallback and all(
                is_covered[span.start : span.end]
            )
            if span.score >= min_score and not is_redundant:
                spans.append(span)
                is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
