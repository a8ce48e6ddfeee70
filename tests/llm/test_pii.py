"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline, lit

from tallylake.llm.pii import CORE_RECOGNIZERS, detect_pii, find_spans, mask_pii
from tallylake.llm.queries import detect_document_pii
from tests.comparison import values
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_documents_df

CORE_KINDS = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
FRAGMENTS = [
    *"aé@..-+ _(0",
    "1.2",
    "255.",
    "256",
    "a@b.c",
    "+1 555",
    "4111111111111111",
    " order ",
]


def found(text: str) -> list[tuple[str, str]]:
    spans = find_spans(pa.array([text])).get(0, [])
    return [(span.kind, text[span.start : span.end]) for span in spans]


def test_query_spans_match_reference_patterns(spark, corpus_dir, corpus_texts):
    rows = values(detect_document_pii(spark, corpus_dir))
    for (_, *counts, digest, spans), text in zip(rows, corpus_texts, strict=True):
        expected = plain.find_core_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in CORE_KINDS
        ]
        assert digest == plain.sha256(serialized)
        assert spans.startswith(serialized)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=4).map("".join), min_size=1)
)
def test_core_spans_match_reference_patterns_in_any_context(texts):
    spans = find_spans(pa.array(texts))
    for i, text in enumerate(texts):
        core_spans = [span[:3] for span in spans.get(i, []) if span.kind in CORE_KINDS]
        assert core_spans == plain.find_core_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("1.2.3.256 and 300.1.2.3.4 and 0001.2.3.4", [("ip", "0001.2.3.4")]),
        ("4111-1111 1111-1111, 4111111111111112", [("card", "4111-1111 1111-1111")]),
        ("4111111111111111 4111111111111111", [("pan", "4111111111111111")] * 2),
        ("+1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("+1 (202) 555-0143 1234568", [("tel", "+1 (202) 555-0143")]),
        ("GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("GB83WEST12345698765432", []),
        ("BE68 5390 0754 7034 BIC TESTBEBB", [("iban", "BE68 5390 0754 7034")]),
        ("AT611904300234573201 100 EUR", [("iban", "AT611904300234573201")]),
        ("call 202 555 0143", [("tel", "202 555 0143")]),
        ("sold 202 555 0143", []),
        ("call about order 202 555 0143", []),
        ("SSN 078-05-1120, not 000-05-1120", [("ssn", "078-05-1120")]),
        (
            "from 2001:db8::8a2e:7334 at 12:30:45 in std::map",
            [("ipv6", "2001:db8::8a2e:7334")],
        ),
        ('api_key = "0123456789abcdef0123"', [("secret", "0123456789abcdef0123")]),
        ('commit = "0123456789abcdef0123"', []),
    ],
)
def test_detection_applies_validators_and_context_words(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize("run", ["a", "1", "1.", "1 ", "+1 ", "a@", "(1", "a:", "="])
def test_long_runs_take_linear_time(run):
    assert ("email", "a@b.c") in found(run * 200_000 + ", 1.2.3.4, a@b.c")


def test_offsets_use_code_points_and_context_adjusts_score(spark):
    docs = documents(
        spark,
        ["👩 é 10.0.0.1", "server 10.0.0.1", "version 10.0.0.1", *EDGE_CASE_TEXTS],
    )
    spans = detect_pii(docs).select("doc_id", inline("pii_spans"))
    assert values(spans) == [
        (0, "ip", 4, 12, 0.7),
        (1, "ip", 7, 15, 1.0),
        (2, "ip", 8, 16, 0.5),
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (None, None),
        (1, "é a@1.2.3.4, +1 202 555 0143."),
        (2, " clean "),
        (2, " clean "),
    ]
    docs = (
        create_documents_df(spark, rows)
        .coalesce(1)
        .withColumn("pii_spans", lit("other"))
    )
    assert values(mask_pii(docs)) == [
        (None, None, "other"),
        (1, "é [EMAIL], [PHONE].", "other"),
        (2, " clean ", "other"),
        (2, " clean ", "other"),
    ]
    assert mask_pii(docs.limit(0)).isEmpty()
    assert values(detect_pii(docs.filter("doc_id = 2"))) == [(2, " clean ", [])] * 2
