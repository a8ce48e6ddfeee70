"""Report how a refresh or a rule change affects published metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from tallylake.concurrency import run_in_parallel
from tallylake.functions.money import to_money, whole_units
from tallylake.gold import catalog
from tallylake.gold.build import build_marts, prepare_gold, raise_failures, read_mart
from tallylake.gold.catalog import SCHEDULED_MARTS, Mart
from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import union_with_label, union_all
from tallylake.plans.exclusive import exclusive_use
from tallylake.quality.gates import error_rates
from tallylake.rule_set import STANDARD_RULES, RuleSet
from tallylake.settings import DEFAULTS, Settings, in_effect
from tallylake.silver.load import load_or_raise
from tallylake.silver.tables import ALL_TABLES, VALIDATED_TABLES
from tallylake.sources.storage import checkpoint

# The metric used to compare two versions of each mart.
HEADLINE_METRICS = {
    catalog.REVENUE_BY_PRODUCT: "revenue_vnd",
    catalog.AR_AGING: "total_outstanding_vnd",
    catalog.AP_AGING: "total_outstanding_vnd",
    catalog.BUDGET_VS_ACTUAL: "variance_vnd",
    catalog.TRIAL_BALANCE: "net_balance_vnd",
    catalog.CASH_FLOW_SUMMARY: "total_debit_vnd",
}

# Each mart's composite key is the subset of these columns present in its schema.
_KEY_COLUMNS = (
    *("company_code", "account_id", "product_line", "cost_center", "flow_category"),
    *("customer_id", "vendor_id", "sales_channel"),
    *("fiscal_year", "fiscal_period", "posting_month", "invoice_month", "aging_bucket"),
)

_CHANGE_TYPE = """
    CASE WHEN old IS NULL THEN 'ADDED' WHEN new IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
    AS change_type
"""

# Relax validation to accept legitimate postings, and convert all amounts to local currency.
PROPOSED_RULES = RuleSet(
    document_statuses=(*STANDARD_RULES.document_statuses, "REVERSED", "PARKED"),
    currencies=("VND", "USD", "EUR", "JPY"),
    cost_center_by_account=True,
    revenue_accounts=("511", "512"),
    convert_missing_amounts=True,
    convert_paid_amounts=True,
)

# Monthly totals used to compare rule sets: mart -> (month column, {output name: source column}).
_MONTHLY_TOTALS = {
    catalog.TRIAL_BALANCE: (
        "posting_month",
        {"debit_vnd": "total_debit_vnd", "credit_vnd": "total_credit_vnd"},
    ),
    catalog.REVENUE_BY_PRODUCT: ("posting_month", {"revenue_vnd": "revenue_vnd"}),
    catalog.AR_AGING: ("invoice_month", {"receivable_vnd": "total_outstanding_vnd"}),
    catalog.AP_AGING: ("invoice_month", {"payable_vnd": "total_outstanding_vnd"}),
}


def gold_refresh_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load new data, rebuild the marts, and return the ADDED, REMOVED and CHANGED metrics.

    The baseline is the marts as written by the previous run.
    """
    lake = Lakehouse(spark, input_dir, settings).as_lasting()
    with exclusive_use(lake):
        old_metrics = checkpoint(_read_headline_metrics(lake, "old"))
        load_or_raise(lake, ALL_TABLES)
        raise_failures(build_marts(lake, SCHEDULED_MARTS))
    return (
        union_all([old_metrics, _read_headline_metrics(lake, "new")])
        .groupBy("mart", *_KEY_COLUMNS)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter("NOT old <=> new")
        .selectExpr(
            *("mart", *_KEY_COLUMNS),
            _CHANGE_TYPE,
            "old.value AS old_value",
            "new.value AS new_value",
        )
    )


def _read_headline_metrics(lake: Lakehouse, version: str) -> DataFrame:
    """Read each headline metric as a struct, to distinguish a null value from a missing row."""

    def read_metric(mart: Mart) -> DataFrame:
        df = read_mart(lake, mart)
        metric = struct(to_money(col(HEADLINE_METRICS[mart])).alias("value")).alias(
            version
        )
        key_columns = [column for column in _KEY_COLUMNS if column in df.columns]
        return df.select(lit(mart.name).alias("mart"), *key_columns, metric)

    return union_all(run_in_parallel(lake.spark, read_metric, HEADLINE_METRICS))


def rule_change_impact(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    *,
    revised_rules: RuleSet = PROPOSED_RULES,
) -> DataFrame:
    """Compare monthly totals and the error rate under the current and the revised rules.

    Each rule set, DEFAULT and REVISED, runs on the full input in an isolated store, so an
    existing store is not modified.
    """
    baseline = replace(
        in_effect(settings), store_dir=None, clock=in_effect(settings).now
    )
    scenarios = {"DEFAULT": baseline, "REVISED": replace(baseline, rules=revised_rules)}
    lakes = [Lakehouse(spark, input_dir, scenario) for scenario in scenarios.values()]
    totals = run_in_parallel(spark, _compute_monthly_totals, lakes)
    return union_with_label("rule_set", dict(zip(scenarios, totals, strict=True)))


def _compute_monthly_totals(lake: Lakehouse) -> DataFrame:
    prepare_gold(lake, list(_MONTHLY_TOTALS), also=VALIDATED_TABLES)
    metrics = union_all(
        read_mart(lake, mart)
        .select(month_column, *column_map.values())
        .toDF("month", *column_map)
        for mart, (month_column, column_map) in _MONTHLY_TOTALS.items()
    )
    rates = error_rates(lake, lake.settings.refresh_max_error_pct)
    overall_error_rate = rates.filter("table_name = 'TOTAL'").first().error_rate_pct
    return metrics.groupBy("month").agg(
        *(
            whole_units(zeroifnull(F.sum(name))).alias(name)
            for name in metrics.columns[1:]
        ),
        lit(overall_error_rate).alias("error_rate_pct"),
    )
