import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallylake.llm.decontamination import (
    drop_contaminated,
    find_overlap,
    remove_overlap,
)
from tallylake.llm.queries import benchmark_overlap
from tallylake.operators.frames import create_local_df
from tests.comparison import get_physical_plan, values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    create_documents_df,
    generate_overlapping_texts,
)


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def test_query_matches_brute_force_reference(spark, corpus_dir, corpus_texts):
    rows = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    expected = plain.compute_ngram_overlap(
        corpus_texts, [(row["item_id"], row["text"]) for row in rows], 13
    )
    assert any(n_hit for _, n_hit, _ in expected)
    assert values(benchmark_overlap(spark, corpus_dir)) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            plain.sha256(",".join(ids)),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, (n_words, n_hit, ids) in enumerate(expected)
    ]


@pytest.mark.parametrize("max_broadcast_text", [10**6, 3000])
def test_edge_case_items_match_reference_in_single_or_multiple_passes(
    spark, max_broadcast_text
):
    texts = [*generate_overlapping_texts(1, 80, longest=30), *EDGE_CASE_TEXTS]
    edge_case_items = [
        (None, "WORD"),
        (100, None),
        (101, "?!"),
        (2, "It-s we"),
        (102, "a é"),
        (9, "a é"),
    ]
    items = [*enumerate(texts[:40:2]), *edge_case_items, *edge_case_items]
    overlap_df = find_overlap(
        documents(spark, texts).coalesce(2),
        benchmark(spark, items),
        max_broadcast_text=max_broadcast_text,
    )
    assert values(overlap_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (doc_id, *row)
        for doc_id, row in enumerate(plain.compute_ngram_overlap(texts, items, 13))
    ]


def test_drops_documents_at_five_percent_overlap_threshold(spark):
    filler = generate_random_words(random.Random(0), 39)
    texts = [" ".join(["Two, Words", *filler[:size]]) for size in (38, 39)]
    docs_df = documents(spark, [*texts, "ends with two", "words begin", None]).coalesce(
        1
    )
    docs_df = docs_df.withColumns({"contaminated": lit(True), "row": lit(1)})
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "two words")]))
    assert values(clean_df) == values(docs_df.filter("doc_id > 0"))


def test_removes_overlapping_spans_and_preserves_remaining_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "É,  two\nWORDS! é two words"), *[(None, None)] * 2]
    ).coalesce(1)
    clean_df = remove_overlap(docs_df, benchmark(spark, [(1, "two words")]))
    assert values(clean_df) == [(None, None), (None, None), (1, "É,  ! é ")]


def test_handles_empty_documents_or_benchmark(spark):
    overlap_df = find_overlap(documents(spark, ["a b"]), benchmark(spark, []))
    assert values(overlap_df) == [(0, "a b", 2, 0, [], [], False)]
    assert find_overlap(documents(spark, []), benchmark(spark, [(1, "a")])).isEmpty()
    assert "Exchange" not in get_physical_plan(overlap_df)
