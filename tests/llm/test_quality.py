import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallylake.llm.kneser_ney import NgramModel
from tallylake.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from tallylake.llm.queries import score_document_quality
from tallylake.operators.frames import create_local_df
from tests.comparison import values
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_overlapping_texts

DOCUMENT_SCHEMA = "doc_id long, lang string, text string"


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts_by_order = [Counter(gram for text in texts for gram in self.grams(text))]
        while len(counts_by_order) < order:
            counts_by_order.append(Counter(gram[1:] for gram in counts_by_order[-1]))
        self.followers, self.cuts = defaultdict(dict), {}
        for counts in counts_by_order:
            n = Counter(counts.values())
            for gram, count in counts.items():
                k = min(count, 3)
                divisor = (n[1] + 2 * n[2]) * n[k]
                discount = k - (k + 1) * n[1] * n[k + 1] / divisor if divisor else 0
                self.followers[gram[:-1]][gram], self.cuts[gram] = count, (
                    discount if discount > 0 else k / 2
                )

    def grams(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + [*(text or "").encode(), "end"]
        return plain.windows(padded, self.order)

    def probability(self, gram: tuple) -> float:
        lower_order_prob = self.probability(gram[1:]) if len(gram) > 1 else 1 / 256
        if not (counts := self.followers.get(gram[:-1])):
            return lower_order_prob
        discounted_count = counts.get(gram, 0) - self.cuts.get(gram, 0)
        return (
            discounted_count + sum(map(self.cuts.get, counts)) * lower_order_prob
        ) / sum(counts.values())

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(gram)) for gram in self.grams(text))


def test_text_statistics_match_reference(corpus_texts):
    texts = [
        *corpus_texts,
        *generate_overlapping_texts(3, 100),
        *EDGE_CASE_TEXTS,
        "a#\n \n\na#\n \na# \n<é>\na#",
    ]
    rows = text_statistics(pa.array(texts)).to_pylist()
    assert [tuple(row.values())[:5] for row in rows] == list(
        map(plain.statistics, texts)
    )


def test_scores_match_reference_regardless_of_broadcast_limit(spark, corpus_texts):
    training = {
        "en": [text[:300] for text in corpus_texts[:20]],
        None: ["é a", "é a", None],
    }
    rows = [(lang, text) for lang, texts in training.items() for text in texts]
    held_out_rows = [
        ("en", corpus_texts[30][:300]),
        ("en", "漢 \x00?"),
        (None, "a é"),
        ("xx", "new"),
    ]
    docs = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows + held_out_rows)],
        DOCUMENT_SCHEMA,
    )
    model = NgramModel.train(docs.filter(col("doc_id") < len(rows)))
    reference_models = {
        lang: ReferenceKneserNey(training.get(lang, []), 4)
        for lang in ("en", None, "xx")
    }

    expected = [
        reference_models[lang].score(text) for lang, text in rows + held_out_rows
    ]
    for max_broadcast_grams in (10**6, 500):
        scored = values(
            model.score(docs, max_broadcast_grams), "doc_id", "log_probability"
        )
        assert [score for _, score in scored] == pytest.approx(expected)


def test_quality_filter_agrees_with_unseen_labels(spark, sample):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    scored_df = score_document_quality(spark, sample).join(labels, "doc_id")
    confusion_matrix = Counter(
        values(scored_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    failure_condition = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
    assert scored_df.filter(
        f"base_failed <> ({failure_condition}) OR base_failed AND kept"
    ).isEmpty()


@pytest.mark.parametrize("is_exact", [True, False], ids=["copies", "near copies"])
@pytest.mark.parametrize("quality", [1, 0], ids=["clean", "junk"])
def test_quality_filter_is_robust_to_heavily_duplicated_text(
    spark, sample, quality, is_exact
):
    labels = spark.read.parquet(f"{sample}/labels.parquet")
    docs = spark.read.parquet(f"{sample}/documents.parquet").filter("lang = 'en'")
    candidates = docs.join(labels, "doc_id").filter(col("quality") == quality)
    text = next(
        text
        for _, text in values(candidates, "doc_id", "text")
        if (stats := plain.statistics(text))[0] >= 100 and not stats[4]
    )
    # Synthetic duplicates, exact or with a numeric suffix, make up a third of the rows.
    suffixes = range(1, docs.count() // 2 + 1)
    duplicates = [(-n, "en", text if is_exact else f"{text} {n}") for n in suffixes]
    skewed_df = docs.select("doc_id", "lang", "text").union(
        create_local_df(spark, duplicates, DOCUMENT_SCHEMA)
    )
    scored_df = evaluate_quality(skewed_df).filter("NOT base_failed")

    confusion_matrix = Counter(
        values(scored_df.join(labels, "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert values(scored_df.filter("doc_id < 0"), "kept") == [(quality == 1,)] * len(
        duplicates
    )


def test_weighted_training_scales_counts_without_dropping_ngrams(spark):
    def count_ngrams(texts: list[str], weight: float) -> list:
        docs = create_local_df(
            spark, [(0, "en", text) for text in texts], DOCUMENT_SCHEMA
        )
        return values(NgramModel.train(docs, weight=lit(weight)).table, "gram", "count")

    assert count_ngrams(["ab ab ab"] * 8 + ["xyz"], 1 / 9) == count_ngrams(
        ["ab ab ab", "xyz"], 1
    )


def test_handles_nulls_duplicate_rows_rare_languages_and_extra_columns(spark):
    words = [f"w{i}" for i in range(20)]
    valid_rows = [(None, None, " ".join(words))] * 2 + [(1, "xx", "\n".join(words))]
    docs = create_local_df(
        spark,
        [*valid_rows, (1, "xx", None), (2, None, " ".join(words[1:]))],
        DOCUMENT_SCHEMA,
    )
    docs = docs.coalesce(1).withColumns({"kept": lit(False), "row": lit(0)})
    assert values(drop_low_quality(docs)) == [(*row, False, 0) for row in valid_rows]
    assert evaluate_quality(docs.limit(0)).isEmpty()
