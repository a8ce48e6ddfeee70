import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tallylake.llm import bpe
from tallylake.llm.queries import bpe_round_trip
from tallylake.llm.vocabulary import TokenizerFile
from tallylake.operators.frames import create_local_df
from tests.comparison import values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_documents_df
from tests.llm.plain import sha256


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_query_matches_reference_ids_and_original_text(
    spark, corpus_dir, corpus_texts, tokenizer
):
    ids = [encode_token_ids(tokenizer, text) for text in corpus_texts]
    assert values(bpe_round_trip(spark, corpus_dir)) == [
        (
            doc_id,
            len(ids[doc_id]),
            sha256(",".join(map(str, ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in enumerate(corpus_texts)
    ]


def test_edge_case_texts_round_trip(spark, tokenizer):
    result_df = bpe.decode(bpe.encode(documents(spark, EDGE_CASE_TEXTS).coalesce(1)))
    assert values(result_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, encode_token_ids(tokenizer, text), text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


@given(
    st.lists(st.text() | st.text("aZé1's.,? \t\n\r\x1c\x85"), min_size=1, max_size=4)
)
def test_encode_matches_reference_tokenizer_for_arbitrary_text(tokenizer, texts):
    encoded = bpe.byte_level_codec(TokenizerFile.read()).encode(pa.array(texts))
    assert encoded.to_pylist() == [encode_token_ids(tokenizer, text) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_on_random_merges_with_ties(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = tuple(
            rng.choice(tokens[: rng.randint(2, len(tokens))]) for _ in range(2)
        )
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    encoder = bpe.PrefixEncoder(vocabulary, merges)
    reference = Tokenizer(BPE(vocabulary, merges))
    for _ in range(300):
        word = "".join(rng.choices(tokens, k=rng.randint(1, 6)))
        assert encoder.encode(word) == reference.encode(word).ids


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer):
    truncated_ids = encode_token_ids(tokenizer, "漢")[:1]
    rows = [
        (0, None),
        (1, []),
        (2, [64, None, -1, 10**6, 65]),
        (3, [*truncated_ids, 64, 50256]),
    ]
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "id int, token_ids array<int>").coalesce(1)
    )
    expected_text = tokenizer.decode(rows[3][1], skip_special_tokens=False)
    assert values(decoded_df, "id", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "ab"),
        (3, expected_text),
    ]


def test_preserves_duplicate_rows_and_passthrough_columns(spark):
    docs_df = (
        create_documents_df(spark, [(None, "a")] * 2)
        .coalesce(1)
        .withColumn("token_ids", lit("old"))
    )
    assert values(bpe.encode_and_decode(docs_df)) == [(None, "a", [64], "a")] * 2
    assert bpe.encode_and_decode(docs_df.limit(0)).isEmpty()


def test_rejects_tokenizer_with_normalizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), str(tokenizer_dir / "word_bpe_49k.json"))
