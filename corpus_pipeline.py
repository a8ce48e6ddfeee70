"""Five-stage pipeline from raw documents to token IDs, materializing the output of each stage.

Every stage processes texts without truncation and returns empty output for empty input. Columns
other than ``doc_id``, ``text``, ``lang`` and ``n_chars`` pass through regardless of name, nulls
included; only the last stage overwrites columns whose names collide with its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tallylake.llm import bpe
from tallylake.llm.decontamination import drop_contaminated
from tallylake.llm.near_dedup import drop_near_duplicates
from tallylake.llm.pii import mask_pii
from tallylake.llm.quality import drop_low_quality
from tallylake.llm.tables import read_table, read_texts
from tallylake.sources.storage import scratch_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or fall outside their language's perplexity bands.

    Null and empty texts are dropped, and a null language gets its own bands. Identical rows are
    kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80 percent overlap of five-word shingles).

    The lowest ID is kept (nulls last), and duplicate rows collapse to one. Texts with no words
    are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, least_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5 percent of their words from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Identical rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars`` for any text that changes.

    No rows are dropped, and null texts remain null.
    """
    return mask_pii(docs, length="n_chars" if "n_chars" in docs.columns else None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, the token count, and a flag for whether decoding reproduces the text.

    No rows are dropped. Null and empty texts produce no tokens.
    """
    token_stats = {
        "n_tokens": size("token_ids").cast("long"),
        "is_lossless": col("decoded") == coalesce("text", lit("")),
    }
    return bpe.encode_and_decode(docs).withColumns(token_stats).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared storage and read back by the next stage.
    """
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
