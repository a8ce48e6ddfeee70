"""Filter out documents that are too short, too repetitive, or perplexity outliers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, struct

from tallylake.llm import arrays, identity
from tallylake.llm.kneser_ney import NgramModel
from tallylake.llm.near_dedup import find_candidate_groups
from tallylake.llm.words import WITHOUT_PUNCTUATION, Words
from tallylake.operators.joins import broadcast_if_small, lookup
from tallylake.sources.storage import scratch_table

_REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_terms long"
)
_CONTENT_COLUMNS = ("lang", "text")
_PERPLEXITY_COLUMNS = ("per_byte", "per_term")

# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the document quality filter.

    Attributes:
        least_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated n-grams to pass the base rules.
        order: Order of the byte-level n-gram model.
        byte_band: Maximum deviation of per-byte perplexity from the median in either direction,
            in multiples of the spread (the scaled MAD).
        term_band: Same as ``byte_band``, for perplexity per term (a run of letters and digits).
        least_spread: Lower bound on the spread, as a fraction of the median.
        least_documents: Languages with fewer documents than this skip perplexity filtering.
            A group of duplicates counts as one document.
    """

    least_words: int = 20
    max_repeat_percent: int = 30
    order: int = 4
    byte_band: float = 10.0
    term_band: float = 7.0
    least_spread: float = 0.02
    least_documents: int = 20


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for each document's ``text`` and flag whether to keep it.

    A Kneser-Ney model is trained on all documents of each ``lang``. Documents that pass the base
    rules determine their language's median and spread of log perplexity, and those outside a
    tolerance band around the median are rejected: low values indicate all-caps text or
    boilerplate, and high values indicate noise, lists or other languages. Short texts have
    higher variance, so their bands are wider.

    Exact and near duplicates within a language, as found by ``find_candidate_groups``, are all
    counted and scored, but each group has the weight of one document. Otherwise a large group
    would dominate the median and spread, and the model would memorize its text.

    Returns one row per input row; repeated rows are treated as duplicates. Null texts are treated
    as empty and fail the base rules. A null ``lang`` is treated as a separate language. Other
    columns are ignored.

    Returns:
        ``doc_id``, ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in those
        words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that repeat an earlier line),
        ``n_repeat_words`` (words in 8-grams that occur more than once in the text),
        ``base_failed``, ``kept``, the log10 perplexities ``per_byte`` and ``per_term``, and
        ``content_hash``.
    """
    grouped = _with_near_duplicate_groups(
        docs.select(*identity.key_columns(_CONTENT_COLUMNS), *_CONTENT_COLUMNS)
    )
    model = NgramModel.train(grouped, rules.order, weight=1 / col("group_size"))
    metrics = model.score(grouped, also={_STATISTICS_SCHEMA: text_statistics})
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    scored = metrics.withColumns(
        {
            "base_failed": (col("n_words") < rules.least_words) | is_repetitive,
            "per_byte": expr("-log_probability / n_predictions"),
            "per_term": expr("-log_probability / (n_terms + 1)"),
        }
    )
    baselines = broadcast_if_small(
        _compute_language_baselines(scored.filter("NOT base_failed"), rules)
    )
    is_inlier = _within_tolerance("per_byte", rules.byte_band) & _within_tolerance(
        "per_term", rules.term_band
    )
    return lookup(scored, baselines, "lang", match_nulls=True).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        (~col("base_failed") & coalesce(is_inlier, lit(True))).alias("kept"),
        *("per_byte", "per_term", "content_hash"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    rejected_keys = (
        evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select(*identity.DOCUMENT_KEY)
        .distinct()
    )
    accepted = identity.join_on_document_key(
        docs, broadcast_if_small(rejected_keys), "left_anti", _CONTENT_COLUMNS
    )
    return accepted.select("row.*")


def text_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the per-text counts used by the base rules and perplexity metrics."""
    words = Words(texts)
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in raw_texts
    ]
    return arrays.to_struct_array(
        n_words=words.counts,
        word_chars=pa.array(
            [len(text.translate(None, _SPACES_AND_CONTINUATIONS)) for text in raw_texts]
        ),
        n_symbols=pa.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts]
        ),
        n_dup_lines=pa.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        n_repeat_words=arrays.segment_sums(_repeated_ngram_mask(words), words.bounds),
        n_terms=Words(texts, WITHOUT_PUNCTUATION).counts,
    )


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW)
    hashes = (words.window_hashes(_REPEAT_WINDOW) + words.owners.view(np.uint64))[
        starts
    ]
    sorted_hashes = np.sort(hashes)
    run_starts, run_lengths = arrays.find_runs(sorted_hashes)
    is_repeated = (
        arrays.SortedHashIndex(sorted_hashes[run_starts[run_lengths > 1]]).find(hashes)
        >= 0
    )
    return arrays.ranges_to_mask(starts[is_repeated], _REPEAT_WINDOW, len(words))


def _with_near_duplicate_groups(keyed_docs: DataFrame) -> DataFrame:
    """Add each document's near-duplicate ``group`` within its language, and the ``group_size``."""
    duplicate_groups = broadcast_if_small(
        find_candidate_groups(keyed_docs, within="lang")
    )
    return lookup(keyed_docs, duplicate_groups, "content_hash").withColumns(
        {
            "group": coalesce("group", "content_hash"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def _compute_language_baselines(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's median text length and the median and spread of both perplexities.

    Each duplicate group contributes one representative document. The spread is based on the
    median absolute deviation, which is robust as long as fewer than half the values are outliers,
    even if all lie on one side. Values are quantized first, so the exact medians need only a
    small histogram per language.
    """

    def quantize(column: str, steps: int) -> Column:
        return expr(f"exp(rint({steps} * ln(one.{column})) / {steps})").alias(column)

    def build_baseline(column: str) -> Column:
        median = col(f"median_{column}")
        mad = F.median(F.abs(col(column) - median))
        spread = greatest(mad * _MAD_SCALE_FACTOR, median * rules.least_spread)
        return struct(median.alias("median"), spread.alias("spread")).alias(
            f"usual_{column}"
        )

    representatives = scratch_table(
        scored.groupBy("lang", "group")
        .agg(
            F.min(struct("content_hash", "n_predictions", *_PERPLEXITY_COLUMNS)).alias(
                "one"
            )
        )
        .select(
            "lang",
            quantize("n_predictions", 100),
            *(quantize(c, 1000) for c in _PERPLEXITY_COLUMNS),
        )
    )
    medians = representatives.groupBy("lang").agg(
        *(F.median(column).alias(f"median_{column}") for column in _PERPLEXITY_COLUMNS),
        F.median("n_predictions").alias("usual_length"),
        count("*").alias("n"),
    )
    medians = broadcast_if_small(
        medians.filter(col("n") >= rules.least_documents).drop("n")
    )
    return (
        lookup(representatives, medians, "lang", "inner", match_nulls=True)
        .groupBy(*medians.columns)
        .agg(*map(build_baseline, _PERPLEXITY_COLUMNS))
    )


def _within_tolerance(column: str, max_deviations: float) -> Column:
    # At the median length, half the variance is attributed to sampling noise, which decreases
    # with text length.
    length_factor = expr("sqrt((1 + usual_length / n_predictions) / 2)")
    baseline = col(f"usual_{column}")
    return (
        F.abs(col(column) - baseline["median"])
        <= max_deviations * length_factor * baseline["spread"]
    )
