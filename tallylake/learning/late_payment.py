"""Predict the probability that a customer invoice will be paid late.

A logistic regression gives a base probability from invoice and customer segment features. A
per-customer effect (the ``habit`` column) then adjusts it: a log-odds offset estimated from that
customer's invoices and shrunk towards zero. These effects are stored in a table rather than as
coefficients, so the regression stays small regardless of the number of customers.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from tallylake.functions.accounting import local_amount
from tallylake.lakehouse import Lakehouse
from tallylake.learning.quality import log_model_metric
from tallylake.operators.frames import run_with_metric
from tallylake.operators.joins import lookup
from tallylake.plans.exclusive import table_write_lock
from tallylake.settings import DEFAULTS, Settings
from tallylake.sources.storage import checkpoint
from tallylake.sources.tables import replace_table
from tallylake.sources.topics import CUSTOMERS, RECEIVABLES

DEFAULT_CUTOFF = date(2025, 1, 1)

FEATURES = ["customer_type", "sales_region", "sales_channel", "term", "log_amount"]

_NUM_HASH_FEATURES = 1024
_WEIGHT_REG_PARAM = 0.01
# Assumes customer effects have a prior standard deviation of about 1 on the log-odds scale.
_CUSTOMER_EFFECT_REG_PARAM = 1.0


def with_features(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the features that are available when an invoice is issued."""
    return lookup(invoices, customers, "customer_id").withColumns(
        {
            "term": datediff("due_date", "invoice_date").cast("string"),
            "log_amount": log1p(F.abs(local_amount())) - log(lit(1e7)),
        }
    )


def _hash_features(invoices: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(invoices)


def _with_base_probability(
    regression: LogisticRegressionModel | None, invoices: DataFrame
) -> DataFrame:
    if regression is None:
        return invoices.withColumn("base_rate", lit(0.5))
    base_probability = vector_to_array(col("probability"))[1].alias("base_rate")
    return regression.transform(_hash_features(invoices)).select(
        *invoices.columns, base_probability
    )


@dataclass(frozen=True)
class LatePaymentModel:
    """A fitted model. With no training data, ``regression`` is None and it predicts 0.5."""

    regression: LogisticRegressionModel | None
    habits: DataFrame

    @classmethod
    def fit(cls, invoices: DataFrame, model_dir: str) -> "LatePaymentModel":
        """Train on invoices with feature columns and the ``was_late`` label, and save the model."""
        train_df = invoices.withColumn("label", col("was_late").cast("double"))
        regression = None
        if not train_df.isEmpty():
            fitted = LogisticRegression(regParam=_WEIGHT_REG_PARAM, tol=1e-4).fit(
                _hash_features(train_df)
            )
            fitted.write().overwrite().save(f"{model_dir}/regression")
            # Reload to drop the training summary, which would pull the session into task closures.
            regression = LogisticRegressionModel.load(f"{model_dir}/regression")
        # Estimate an L2-regularized intercept per customer with a single Newton step.
        rate = col("base_rate")
        effect = F.sum(col("label") - rate) / (
            F.sum(rate * (1 - rate)) + _CUSTOMER_EFFECT_REG_PARAM
        )
        scored = _with_base_probability(regression, train_df)
        customer_effects = scored.groupBy("customer_id").agg(effect.alias("habit"))
        return cls(regression, replace_table(customer_effects, f"{model_dir}/habits"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LatePaymentModel":
        """Load a model saved by ``fit``."""
        customer_effects = spark.read.parquet(f"{model_dir}/habits")
        if customer_effects.isEmpty():
            return cls(None, customer_effects)
        return cls(
            LogisticRegressionModel.load(f"{model_dir}/regression"), customer_effects
        )

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``late_probability`` from the feature columns. Unseen customers get a zero effect."""
        rate = col("base_rate")
        odds_ratio = exp(least(zeroifnull("habit"), lit(30.0)))
        probability = coalesce(
            try_divide(rate * odds_ratio, rate * odds_ratio + 1 - rate), rate
        )
        scored = lookup(
            _with_base_probability(self.regression, invoices),
            self.habits,
            "customer_id",
        )
        return scored.select(*invoices.columns, probability.alias("late_probability"))


def predict_late_payment(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on invoices issued and due before the cutoff, and score those issued on or after it.

    ``was_late`` is the actual outcome, set only for invoices whose due date has passed. The
    fitted model is saved to ``models/late_payment``.

    Args:
        model_dir: Path of a previously saved model. If set, training is skipped.
    """
    lake = Lakehouse(spark, input_dir, settings)
    fields = ("customer_id", "sales_channel", "amount", "amount_vnd")
    issued, due, cleared = map(col, ("invoice_date", "due_date", "cleared_date"))
    invoices = (
        lake.current(RECEIVABLES, *fields, "invoice_date", "due_date", "cleared_date")
        .filter(issued.isNotNull() & due.isNotNull())
        .withColumn(
            "was_late", when(due < lake.today, cleared.isNull() | (cleared > due))
        )
    )
    customers = lake.current(CUSTOMERS, "customer_type", "sales_region")
    invoices = checkpoint(with_features(invoices, customers))

    if model_dir:
        model = LatePaymentModel.load(spark, model_dir)
    else:
        train_df = invoices.filter(
            (issued < cutoff) & (due < cutoff) & isnotnull("was_late")
        )
        with table_write_lock(lake, output_dir := lake.path("models", "late_payment")):
            model = LatePaymentModel.fit(train_df, output_dir)
    scored = model.score(invoices.filter(issued >= cutoff))
    scored, labeled_count = run_with_metric(
        scored.select("ar_id", "late_probability", "was_late"),
        checkpoint,
        count("was_late"),
    )

    labeled_df = scored.dropna().withColumn("label", col("was_late").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
    auc = evaluator.evaluate(labeled_df) if labeled_count else None
    log_model_metric(
        lake, "late_payment", "area under the ROC curve", auc, labeled_count
    )
    return scored
