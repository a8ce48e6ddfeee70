"""Queries that run each operator on a full table in a corpus directory and hash long outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from tallylake.llm import bpe
from tallylake.llm.decontamination import find_overlap
from tallylake.llm.html_extraction import extract_main_text
from tallylake.llm.lm_scoring import score_documents
from tallylake.llm.near_dedup import find_near_duplicate_groups
from tallylake.llm.pii import CORE_RECOGNIZERS, detect_pii
from tallylake.llm.quality import evaluate_quality
from tallylake.llm.substring_dedup import remove_repeated_passages
from tallylake.llm.tables import read_table, read_texts
from tallylake.llm.token_counts import count_tokens

CONTEXT_TOKENS = 1024


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_texts(spark, corpus_dir))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and decoded text."""
    return bpe.encode_and_decode(read_texts(spark, corpus_dir)).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _hash_array(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages from each document and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, corpus_dir, "documents"), window=20
    )
    text_hash = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    overlap = find_overlap(
        read_texts(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _hash_array(col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near duplicates using three-word shingles and an 85% Jaccard similarity threshold."""
    return find_near_duplicate_groups(
        read_texts(spark, corpus_dir), shingle_words=3, least_percent=85
    )


def extract_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_texts(spark, corpus_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def score_document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's statistics, perplexities and whether it passes the quality rules."""
    return evaluate_quality(read_texts(spark, corpus_dir)).drop("content_hash")


def compute_language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_texts(spark, corpus_dir), held_out)


def detect_document_pii(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of the spans of the core kinds."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return detect_pii(read_texts(spark, corpus_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in core_kinds),
        _hash_array(format_spans(filter_spans(*core_kinds))).alias("base_sha256"),
        concat_ws(",", format_spans(col("pii_spans"))).alias("spans"),
    )


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _hash_array(values: Column) -> Column:
    return sha2(concat_ws(",", values), 256)
