"""Suggest corrections for ledger lines with a missing cost center or an unknown account."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    substring,
    when,
)

from tallylake.lakehouse import Lakehouse
from tallylake.learning.precedents import LabelSuggester
from tallylake.learning.quality import log_model_metric
from tallylake.operators.joins import lookup
from tallylake.plans.exclusive import overwrite_with_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.storage import checkpoint
from tallylake.sources.topics import LINES

DEFAULT_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)

COST_CENTER_SUGGESTER = LabelSuggester(
    label="cost_center",
    contexts={
        "partner at plant": ("customer_id", "vendor_id", "plant", "account_class"),
        "partner": ("customer_id", "vendor_id", "account_class"),
        "account at plant": ("plant", "account_id"),
        "class at plant": ("plant", "account_class"),
        "plant": ("plant",),
    },
)

ACCOUNT_SUGGESTER = LabelSuggester(
    label="account_id",
    contexts={
        "wording and coding": (
            "wording",
            "debit_credit",
            "tax_code",
            "profit_center",
            "role",
        ),
        "wording": ("wording",),
        "coding": ("debit_credit", "tax_code", "profit_center", "role"),
        "vendor": ("vendor_id", "cost_center", "debit_credit", "role"),
    },
    words="words",
)


def with_cost_center_features(lines: DataFrame) -> DataFrame:
    """Add ``account_class``, a coarser feature that covers accounts with no training data."""
    return lines.withColumn("account_class", substring("account_id", 1, 3))


def with_account_features(lines: DataFrame) -> DataFrame:
    """Add lowercase, letter-only item text tokens and the names of non-null reference fields."""
    text = lower(coalesce("item_text", lit("")))
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0)
    ref_fields = ("customer_id", "vendor_id", "cost_center", "plant", "assignment")
    populated_refs = concat_ws(
        " ", *(when(isnotnull(field), field) for field in ref_fields)
    )
    return lines.withColumns(
        {
            "words": array_distinct(tokens),
            "wording": array_join(tokens, " "),
            "role": populated_refs,
        }
    )


def _assign_dataset_split(
    lines: DataFrame, is_valid: Column, cutoff: datetime
) -> DataFrame:
    """Mark invalid lines REPAIR, valid lines created before the cutoff TRAIN, and the rest TEST."""
    is_before_cutoff = col("created_at") < cutoff
    split = when(~is_valid, "REPAIR").when(is_before_cutoff, "TRAIN").otherwise("TEST")
    return checkpoint(lines.withColumn("usage", split))


def _suggestions(
    lake: Lakehouse, suggester: LabelSuggester, lines: DataFrame, model_dir: str | None
) -> DataFrame:
    """Fit or load a model, score the TEST and REPAIR lines, and log the TEST accuracy."""
    model_name = f"{suggester.label}_suggestions"
    if model_dir:
        model = lake.spark.read.parquet(model_dir)
    else:
        fitted = suggester.fit(lines.filter("usage = 'TRAIN'"))
        model = overwrite_with_lock(lake, "models", model_name, fitted)
    scoring_df = lines.filter("usage <> 'TRAIN'")
    scored = checkpoint(
        suggester.suggest(model, scoring_df, ["gl_id", "usage", suggester.label])
    )
    is_correct = col("suggestion").eqNullSafe(col(suggester.label)).cast("int")
    accuracy, test_count = (
        scored.filter("usage = 'TEST'").agg(avg(is_correct), count("*")).first()
    )
    log_model_metric(lake, model_name, "accuracy", accuracy, test_count)
    return scored


def suggest_cost_center(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Suggest a cost center from partner, plant and account, for lines whose account allows one.

    Args:
        cutoff: Train on lines created before this time. The model is saved under ``models``.
        model_dir: Path of a previously saved model. If set, training is skipped.
    """
    lake = Lakehouse(spark, input_dir, settings)
    fields = (
        "cost_center",
        "account_id",
        "plant",
        "customer_id",
        "vendor_id",
        "created_at",
    )
    accounts = (
        lake.input("chart_of_accounts")
        .filter("allows_cost_center")
        .select("account_id")
    )
    lines = lookup(lake.current(LINES, *fields), accounts, "account_id", "left_semi")
    lines = _assign_dataset_split(
        with_cost_center_features(lines), isnotnull("cost_center"), cutoff
    )
    return _suggestions(lake, COST_CENTER_SUGGESTER, lines, model_dir).toDF(
        "gl_id", "usage", "booked_cost_center", "suggested_cost_center", "confidence"
    )


def suggest_ledger_account(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Suggest an account for lines posted to an unknown account, based mainly on their item text.

    Args:
        cutoff: Train on lines created before this time. The model is saved under ``models``.
        model_dir: Path of a previously saved model. If set, training is skipped.
    """
    lake = Lakehouse(spark, input_dir, settings)
    coding_fields = (
        "debit_credit",
        "tax_code",
        "profit_center",
        "cost_center",
        "plant",
    )
    ref_fields = ("customer_id", "vendor_id", "assignment")
    accounts = lake.input("chart_of_accounts").select(
        "account_id", lit(True).alias("is_known")
    )
    lines = lake.current(
        LINES, "account_id", "item_text", *coding_fields, *ref_fields, "created_at"
    )
    lines = with_account_features(lookup(lines, accounts, "account_id"))
    lines = _assign_dataset_split(lines, isnotnull("is_known"), cutoff)
    return _suggestions(lake, ACCOUNT_SUGGESTER, lines, model_dir).toDF(
        "gl_id", "usage", "booked_account", "suggested_account", "confidence"
    )
