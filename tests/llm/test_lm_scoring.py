import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallylake.llm.hmm import HiddenMarkovModel
from tallylake.llm.lm_scoring import score_documents
from tallylake.llm.queries import compute_language_model_scores
from tallylake.operators.frames import create_local_df
from tests.comparison import values
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_documents_df

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def compute_base_score_rows(texts: list[str | None], held_out: list[bool]) -> list:
    tokenized = [[*plain.words(plain.lowercase_ascii(text)), None] for text in texts]
    counts = Counter(
        token
        for i, tokens in enumerate(tokenized)
        if not held_out[i]
        for token in tokens
    )
    total, rows = counts.total(), []
    for i, tokens in enumerate(tokenized):
        probs = [
            (counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))
            for token in tokens
        ]
        n_known = sum(token in counts for token in tokens)
        rows.append(
            (
                i,
                held_out[i],
                len(tokens),
                n_known,
                total,
                pytest.approx(np.log10(probs).sum()),
            )
        )
    return rows


def test_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(1)
    model = HiddenMarkovModel.from_counts(1000 * rng.random((8, 3)), np.full(4, 0.25))
    sequences = [[2], [0, 3, 3, 1, 0], [1, 2], [3, 0, 2, 2]]
    likelihoods, counts = [], np.zeros((8, 3))
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * math.prod(model.moves[transition] for transition in pairwise(path))
            * model.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            rows = [*symbols, 7, *(4 + state for state in path[:-1])]
            np.add.at(counts, (rows, path * 2), prob / likelihoods[-1])

    packed = np.concatenate(sequences), np.array(list(map(len, sequences)))
    assert model.log_likelihoods(*packed) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )
    assert model.expected_counts(*packed) == pytest.approx(counts, rel=1e-5)


def test_training_does_not_split_or_truncate_long_sequences(spark):
    rng = np.random.default_rng(2)
    frequencies = np.full(4, 0.25)
    lengths = np.array([3, 257, 20_000, 1, 600])
    sequences = [rng.integers(4, size=length, dtype=np.uint16) for length in lengths]
    initial = HiddenMarkovModel.initial(frequencies, 3)
    counts = initial.expected_counts(np.concatenate(sequences), lengths)
    assert counts[-1].sum() == pytest.approx(len(lengths))
    assert counts[4:-1].sum() == pytest.approx((lengths - 1).sum())

    df = create_local_df(
        spark, [(sequence.tobytes(),) for sequence in sequences], "symbols binary"
    )
    trained = HiddenMarkovModel.train(
        df.coalesce(2), frequencies, states=3, iterations=1
    )
    expected = HiddenMarkovModel.from_counts(counts, frequencies)
    for attr in ("start", "moves", "emissions"):
        assert getattr(trained, attr) == pytest.approx(
            getattr(expected, attr), rel=1e-9
        )


def test_query_baseline_matches_reference_and_hmm_beats_it_on_held_out_texts(
    spark, sample
):
    texts = (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(len(texts))
    ]
    rows = values(compute_language_model_scores(spark, sample))
    assert [row[:-1] for row in rows] == compute_base_score_rows(texts, held_out)
    gains = [
        (score - base) / n_tokens
        for _, is_held_out, n_tokens, _, _, base, score in rows
        if is_held_out
    ]
    assert np.mean(gains) > 0.15
    assert np.mean(np.array(gains) > 0) > 0.95


def test_hmm_learns_word_order(spark):
    rng = random.Random(0)
    topics = [[f"{topic}{i}" for i in range(5)] for topic in "ab"]
    halves = [
        [" ".join(rng.choices(topic, k=30)) for topic in topics] for _ in range(200)
    ]
    texts = list(map(" ".join, halves))
    shuffled = " ".join(rng.sample(texts[0].split(), 60))
    scored_df = score_documents(
        documents(spark, [shuffled, *texts]).coalesce(2), col("doc_id") < 2
    )
    rows = values(scored_df, "doc_id", "base_score", "score")
    (_, shuffled_base, shuffled_score), (_, base, score) = rows[:2]
    assert shuffled_base == pytest.approx(base)
    assert score > base + 10 > shuffled_score + 10


def test_edge_case_scores_are_independent_of_broadcast_limit(spark, corpus_texts):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *corpus_texts[:30]]
    conflicting_columns = {"held_out": lit(1), "score": lit("")}
    docs = documents(spark, texts).coalesce(2).withColumns(conflicting_columns)
    options = {"held_out": col("doc_id") % 3 == 0, "iterations": 1, "word_symbols": 200}
    low_limit, high_limit = (
        values(score_documents(docs, broadcast_words=n, **options))
        for n in (200, 10**6)
    )
    assert [row[:-1] for row in low_limit] == compute_base_score_rows(
        texts, [n % 3 == 0 for n in range(len(texts))]
    )
    assert [row[-1] for row in low_limit] == pytest.approx(
        [row[-1] for row in high_limit]
    )
    assert all(-math.inf < row[-1] < 0 for row in low_limit)


def test_handles_null_ids_empty_training_set_and_empty_input(spark):
    docs = create_documents_df(spark, [(None, "a"), (None, "a"), (1, "a b")]).coalesce(
        1
    )
    scored_df = score_documents(docs, col("doc_id") > 0, iterations=1)
    assert values(scored_df, *BASE_COLUMNS[:5]) == [(None, False, 2, 2, 4)] * 2 + [
        (1, True, 3, 2, 4)
    ]
    all_held_out_df = score_documents(docs, lit(True), iterations=1).filter("score < 0")
    assert values(all_held_out_df, *BASE_COLUMNS[3:]) == [(0, 0, pytest.approx(0))] * 3
    assert score_documents(docs.limit(0), iterations=1).isEmpty()
