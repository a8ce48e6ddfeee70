import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, lower

from tallylake.llm.hyperminhash import (
    ShingleSets,
    compute_band_keys,
    expected_collisions,
    estimate_jaccard,
    may_reach_threshold,
)
from tallylake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tallylake.llm.queries import near_duplicates
from tests.comparison import values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    create_documents_df,
)


def generate_near_duplicates(
    rng: random.Random, n_words: int, n_texts: int, drift_prob: float
) -> list[str]:
    """Generate texts by replacing up to three words in a base text or an earlier variant."""
    variants = [generate_random_words(rng, n_words)]
    for _ in range(n_texts):
        words = list(rng.choice(variants) if rng.random() < drift_prob else variants[0])
        for word in generate_random_words(rng, rng.randint(1, 3)):
            words[rng.randrange(n_words)] = word
        variants.append(words)
    return [" ".join(words) for words in variants[1:]]


def generate_sketch_pairs(
    size: int, n_shared: int, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    shape = (n_pairs, 2 * size - n_shared)
    hashes = np.random.default_rng(size).integers(2**64, size=shape, dtype=np.uint64)
    sides = (np.sort(side).ravel() for side in (hashes[:, :size], hashes[:, -size:]))
    return tuple(
        ShingleSets(side, size * np.arange(n_pairs + 1)).registers() for side in sides
    )


def test_query_groups_match_all_pairs_reference(spark, corpus_dir, corpus_texts):
    assert values(near_duplicates(spark, corpus_dir)) == [
        (
            doc_id,
            len(plain.shingles(corpus_texts[doc_id], 3)),
            component_id,
            component_id == doc_id,
        )
        for doc_id, component_id in enumerate(
            plain.find_connected_components(corpus_texts, 3, 85)
        )
    ]


def test_groups_near_threshold_match_reference_with_small_tiles(spark):
    rng = random.Random(0)
    cluster_specs = [(60, 150, 0.0), (70, 120, 0.9), (150, 120, 0.2), (40, 30, 0.5)]
    words = generate_random_words(rng, 22)
    boundary_texts = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts = [
        text for spec in cluster_specs for text in generate_near_duplicates(rng, *spec)
    ]
    texts += [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b",
        "A\nb",
        "b a",
        "É",
        "é",
    ]
    rng.shuffle(texts)

    groups = find_near_duplicate_groups(
        documents(spark, texts), 3, 85, tile_weight=50_000
    )
    expected = plain.find_connected_components(texts, 3, 85)
    assert 100 < len(set(expected)) < len(texts) - 150
    assert values(groups, "doc_id", "component_id") == list(enumerate(expected))


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (5, "A"),
        (5, "A"),
        (5, "b"),
        (None, "c"),
        (None, "C"),
        (6, "b"),
    ]
    docs = create_documents_df(spark, [*rows, (7, None), (8, None), (9, "")]).coalesce(
        1
    )
    docs = docs.withColumns(
        dict.fromkeys(["node", "row", "content_hash"], lit("other"))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df.select("doc_id", lower("text"))) == [
        (None, "c"),
        (5, "a"),
        (5, "b"),
        (7, None),
        (8, None),
        (9, ""),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_lsh_band_and_pass_similarity_filter(size):
    left, right = generate_sketch_pairs(size, size * 8 // 9, 2000)
    assert (
        (compute_band_keys(left, 0.8) == compute_band_keys(right, 0.8))
        .any(axis=1)
        .all()
    )
    assert may_reach_threshold(0.8, left, right, size, size).all()
    assert estimate_jaccard(left, right, size, size)[0].mean() == pytest.approx(
        0.8, abs=0.01
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = generate_sketch_pairs(500, 0, 8000)
    collisions = np.count_nonzero((left == right) & (left > 0)) / len(left)
    assert collisions == pytest.approx(expected_collisions(500, 500), rel=0.2)
    assert not may_reach_threshold(0.8, left, right, 500, 500).any()


def test_short_texts_do_not_collide_on_empty_buckets():
    keys = compute_band_keys(
        ShingleSets.of(pa.array(["a b c d", "e f g h"]), 3).registers(), 0.85
    )
    assert (keys[0] != keys[1]).all()
