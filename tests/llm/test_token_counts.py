import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallylake.llm.queries import token_counts
from tallylake.llm.token_counts import count_tokens, token_counter
from tallylake.llm.vocabulary import Pieces, TokenizerFile, respects_piece_boundaries
from tests.comparison import get_physical_plan, values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_documents_df

FRAGMENTS = [" ", " ", "\n", " ", " ", "\x85", "a", "à", "'", "s", "1", "<|endoftext|>"]
FRAGMENTS += [*".,?\t\r\v\f\x1c"]


def length(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def test_query_counts_match_tokenizers_library(
    spark, corpus_dir, corpus_texts, tokenizer
):
    expected_counts = [length(tokenizer, text) for text in corpus_texts]
    assert values(token_counts(spark, corpus_dir)) == [
        (
            doc_id,
            len(text.encode()),
            expected_counts[doc_id],
            expected_counts[doc_id] > 1024,
        )
        for doc_id, text in enumerate(corpus_texts)
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_handles_edge_case_texts_in_small_batches(spark, tokenizer_dir, file):
    path = str(tokenizer_dir / file)
    tokenizer = Tokenizer.from_file(path)
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_TEXTS).coalesce(1), path, batch_bytes=40
    )
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens") == [
        (doc_id, len((text or "").encode()), length(tokenizer, text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_counts_match_sentencepiece_library(tokenizer_dir):
    path = str(tokenizer_dir / "piece_bpe_32k.model")
    encoded = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    counts = token_counter(TokenizerFile.read(path)).count(pa.array(EDGE_CASE_TEXTS))
    assert counts.tolist() == list(map(len, encoded))


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_splitting_preserves_token_counts(tokenizer, texts):
    counts = token_counter(TokenizerFile.read()).count(pa.array(texts))
    assert counts.tolist() == [length(tokenizer, text) for text in texts]


def test_splits_long_text_without_spaces():
    pieces = Pieces.of(pa.array(["漢字。\n" * 1000, "a,b\t" * 1000]))
    assert max(map(len, pieces.distinct.to_pylist())) == len("\n漢字。".encode())


@pytest.mark.parametrize(
    ("added", "may_split"), [("<a>", True), ("a.b", False), ("a\n", False)]
)
def test_added_tokens_are_never_split(tokenizer, added, may_split):
    extended = Tokenizer.from_str(tokenizer.to_str())
    extended.add_tokens([added])
    tokenizer_json = extended.to_str()
    text = f"x {added} y, {added}{added}"
    assert respects_piece_boundaries(json.loads(tokenizer_json)) == may_split
    counter = token_counter(TokenizerFile(".json", tokenizer_json.encode()))
    assert counter.count(pa.array([text])).tolist() == [length(extended, text)]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs = create_documents_df(spark, [(None, "a b"), (None, "a b")]).coalesce(1)
    docs = docs.withColumns({"N_Tokens": lit("old"), "a.b": lit(1)})
    counts_df = count_tokens(docs)
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_bytes", "n_tokens"]
    assert values(counts_df) == [(None, "a b", 1, 3, 2)] * 2
    assert count_tokens(docs.limit(0)).isEmpty()


def test_filtering_on_counts_evaluates_udf_once_without_shuffle(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    plan = get_physical_plan(
        count_tokens(docs).filter("n_tokens > 5").select("doc_id", "n_bytes")
    )
    assert plan.count(") ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan
