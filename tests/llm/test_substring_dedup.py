import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tallylake.llm.queries import substring_dedup
from tallylake.llm.substring_dedup import remove_repeated_passages
from tallylake.llm.words import Words
from tests.comparison import get_physical_plan, values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    create_documents_df,
    generate_overlapping_texts,
)


def assert_matches_brute_force(spark, texts, window, **options):
    result = remove_repeated_passages(documents(spark, texts), window, **options)
    assert values(result, "doc_id", "n_words", "n_removed", "kept_text") == [
        (doc_id, *row)
        for doc_id, row in enumerate(plain.deduplicate_substrings(texts, window))
    ]


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert values(substring_dedup(spark, corpus_dir)) == [
        (doc_id, n_words, n_removed, plain.sha256(kept_text))
        for doc_id, (n_words, n_removed, kept_text) in enumerate(
            plain.deduplicate_substrings(corpus_texts, 20)
        )
    ]


@pytest.mark.parametrize(
    ("window", "anchor_words", "common"), [(20, 8, 999), (6, 2, 3), (1, 8, 5)]
)
def test_handles_overlapping_periodic_and_edge_case_texts(
    spark, window, anchor_words, common
):
    texts = [
        *generate_overlapping_texts(window, 150),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    options = {"anchor_words": anchor_words, "common_anchor_places": common}
    assert_matches_brute_force(spark, texts, window, shard_bytes=20_000, **options)


def test_passages_with_same_anchor_can_span_arrow_batches(spark, set_option):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert_matches_brute_force(
        spark, generate_overlapping_texts(0, 60), 10, anchor_words=2, shard_bytes=1000
    )


def test_deduplicates_short_runs_of_one_word(spark):
    texts = [f"start {f'word{size} ' * size}end" for size in range(18, 40)]
    assert_matches_brute_force(spark, texts, 20)


def test_match_requires_full_window_within_one_document(spark):
    texts = ["a b c d", "x a b", "c d y", "é  b\nc d!", "é  b\nc d z"]
    result = remove_repeated_passages(documents(spark, texts), window=3)
    assert values(result, "doc_id", "kept_text", "removed_spans")[1:] == [
        (1, "x a b", []),
        (2, "c d y", []),
        (3, "é b c d!", []),
        (4, "z", [{"start": 0, "end": 9}]),
    ]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    first, second = (
        " ".join(generate_random_words(random.Random(seed), 25)) for seed in range(2)
    )
    docs = create_documents_df(
        spark, [(None, first), (7, first), (7, first), (7, second)]
    )
    docs = docs.withColumns(dict.fromkeys(["shard", "tie", "n_words"], lit("other")))
    assert values(remove_repeated_passages(docs), "doc_id", "n_removed") == [
        (None, 25),
        (7, 0),
        (7, 0),
        (7, 25),
    ]
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("repeated_id", [0, None])
def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, set_option, repeated_id
):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    other_rows = list(enumerate(generate_overlapping_texts(3, 40), 1))
    text = " ".join(
        [
            *generate_random_words(random.Random(0), 30),
            *(doc_text for _, doc_text in other_rows[:3]),
        ]
    )
    duplicates = [(repeated_id, text)] * 400
    rows = other_rows + duplicates if repeated_id is None else duplicates + other_rows

    result = remove_repeated_passages(
        create_documents_df(spark, rows), shard_bytes=10_000
    )
    expected = plain.deduplicate_substrings([doc_text for _, doc_text in rows], 20)
    actual = (
        result.withColumn("task", spark_partition_id()).drop("removed_spans").collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *fields) for (doc_id, _), fields in zip(rows, expected, strict=True)
    )
    assert max(Counter(row.task for row in actual).values()) < len(duplicates) / 2


def test_window_hash_collisions_are_resolved_by_comparing_words():
    words = Words(pa.array(["a b", "c d", "c d", "a b", "a d"]))
    words.hashes = np.zeros(len(words), np.uint64)
    assert np.flatnonzero(words.repeated_windows(2)).tolist() == [4, 6]


def test_texts_are_shuffled_once(spark, corpus_dir):
    result = substring_dedup(spark, corpus_dir)
    result.collect()
    final_plan = get_physical_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1
