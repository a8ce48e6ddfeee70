"""Tests for the corpus pipeline. The email address used here is synthetic."""

from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparison import collect_rows, values
from tests.llm import plain
from tests.llm.corpora import create_documents_df


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, tmp_path, tokenizer
):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet")
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"]}
    rows = docs.to_pylist()
    candidates = [
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 1500
    ]
    # Reverse the word order to create distinct texts of the same quality.
    first, second, third, *_ = (
        {**r, "text": " ".join(r["text"].split()[::-1])} for r in candidates
    )
    injected_rows = [
        {**first, "doc_id": 1000},
        {**first, "doc_id": 1001, "text": first["text"] + " the end"},
        {**second, "doc_id": 1002},
        {**third, "doc_id": 1003, "text": "ed@example.com " + third["text"]},
        {**third, "doc_id": 1004, "text": "the same again " * 50},
        dict.fromkeys(first),
    ]
    corpus = pa.Table.from_pylist(rows + injected_rows * 2, docs.schema)
    benchmark = pa.table({"item_id": [1], "text": [second["text"]]})
    pq.write_table(corpus, tmp_path / "documents.parquet")
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    result = collect_rows(corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id"))

    assert list(result[0]) == [
        *docs.column_names,
        "token_ids",
        "n_tokens",
        "is_lossless",
    ]
    assert [row["doc_id"] for row in result if row["doc_id"] >= 1000] == [1000, 1003]
    assert result[-1]["text"].startswith("[EMAIL] ")
    assert result[-1]["n_chars"] == len(result[-1]["text"])
    assert len(result) > 0.65 * len(rows)
    assert plain.find_connected_components(
        [row["text"] for row in result], 5, 80
    ) == list(range(len(result)))
    for row in result:
        assert row["is_lossless"] and not plain.find_core_pii_spans(row["text"])
        assert (
            row["token_ids"]
            == tokenizer.encode(row["text"], add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 1, 1]),
        ("near_dedup", [1, 2, 3]),
        ("decontamination", [None, 1, 1, 2, 3]),
        ("pii", [None, 1, 1, 2, 3]),
        ("bpe", [None, 1, 1, 2, 3]),
    ],
)
def test_stages_handle_nulls_long_texts_and_conflicting_columns(
    spark, corpus_dir, name, kept_ids
):
    long_text = " ".join(map("".join, product("abcdefgh", repeat=5)))
    rows = [(None, long_text), (1, long_text), (1, long_text), (2, None), (3, "")]
    extra_columns = [
        "lang",
        "source",
        "row",
        "kept",
        "node",
        "number",
        "item_ids",
        "is_changed",
    ]
    docs = (
        create_documents_df(spark, rows)
        .coalesce(1)
        .withColumn("n_chars", lit(None).cast("long"))
    )
    docs = docs.withColumns(dict.fromkeys(extra_columns, lit(None).cast("string")))

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    expected = [row for row in values(docs) if row[0] in kept_ids]
    actual = values(result, *docs.columns)
    assert [row[0] for row in actual] == kept_ids and set(actual) == set(expected)


def test_stages_handle_empty_input(spark, corpus_dir):
    empty_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").filter(
        "doc_id < 0"
    )
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, empty_df, corpus_dir)
        assert result.dtypes[: len(empty_df.columns)] == empty_df.dtypes
        assert result.isEmpty()
