"""Accounting expressions: debit/credit, local amounts, aging, payment terms and classifications."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring, when, zeroifnull

from tallylake.functions.mappings import translate
from tallylake.functions.money import to_money

LOCAL_CURRENCY = "VND"
FOREIGN_CURRENCIES = ("USD", "EUR", "JPY", "SGD")

# Maximum days overdue (inclusive) for each aging bucket.
AGING_LIMITS = {"CURRENT": 0, "1_30_DAYS": 30, "31_60_DAYS": 60, "61_90_DAYS": 90}
OLDEST_BUCKET = "OVER_90_DAYS"
AGING_BUCKETS = ("PAID", *AGING_LIMITS, OLDEST_BUCKET)

# Credit period in days for each payment term.
TERM_DAYS = {
    "IMMEDIATE": 0,
    "NET15": 15,
    "NET30": 30,
    "NET45": 45,
    "NET60": 60,
    "NET90": 90,
    "END_MONTH": 30,
}
DEFAULT_TERM_DAYS = 30

# Product names keyed by the first four characters of the revenue account.
PRODUCT_NAMES = {
    "5111": "Fresh milk",
    "5112": "Condensed milk",
    "5113": "Milk powder",
    "5114": "Yogurt",
    "5115": "Ice cream and juice",
}

# Cash flow categories keyed by document type.
FLOW_CATEGORIES = {
    "DZ": "INFLOW_AR_COLLECTION",
    "KZ": "OUTFLOW_AP_PAYMENT",
    "RV": "REVENUE_INVOICE",
    "DR": "REVENUE_INVOICE",
    "KR": "PURCHASE_INVOICE",
    "RE": "PURCHASE_INVOICE",
    "SA": "GENERAL_POSTING",
    "WA": "GOODS_MOVEMENT",
}
OTHER_FLOW = "OTHER"

BUDGET_STATUSES = ("OVER_BUDGET", "UNDER_BUDGET", "ON_TRACK")


def is_debit() -> Column:
    return col("debit_credit") == "D"


def is_credit() -> Column:
    return col("debit_credit") == "C"


def is_posted() -> Column:
    return col("status") == "POSTED"


def is_unpaid() -> Column:
    """Check whether an invoice's status is null or anything other than PAID."""
    return ~col("status").eqNullSafe("PAID")


def has_account_prefix(*prefixes: str) -> Column:
    """Check whether ``account_id`` starts with any of the prefixes."""
    return reduce(or_, (col("account_id").startswith(prefix) for prefix in prefixes))


def local_amount() -> Column:
    """Return the local currency amount, falling back to ``amount`` as domestic records omit it."""
    return coalesce("amount_vnd", "amount")


def signed_amount(amount: Column) -> Column:
    """Return the amount for debits, its negation for credits, and null otherwise."""
    return when(is_debit(), amount).when(is_credit(), -amount)


def outstanding_amount(amount_column: str = "amount") -> Column:
    """Return the invoice amount minus the amount paid."""
    return to_money(col(amount_column) - zeroifnull("paid_amount"))


def aging_bucket(days_overdue: Column) -> Column:
    """Return an unpaid invoice's aging bucket. Null ``days_overdue`` maps to the oldest bucket."""
    bucket_cases = [
        when(days_overdue <= limit, bucket) for bucket, limit in AGING_LIMITS.items()
    ]
    return coalesce(*bucket_cases, lit(OLDEST_BUCKET))


def term_days(payment_terms: Column) -> Column:
    """Return the credit period in days for a partner's payment terms."""
    return translate(payment_terms, TERM_DAYS, DEFAULT_TERM_DAYS)


def product_line(account_id: Column) -> Column:
    return substring(account_id, 1, 4)


def product_name(line: Column) -> Column:
    return translate(line, PRODUCT_NAMES, "Other")


def flow_category(doc_type: Column) -> Column:
    """Map a document type to its cash flow category."""
    return translate(doc_type, FLOW_CATEGORIES, OTHER_FLOW)


def budget_status(
    actual: Column, budget: Column, tolerance: Decimal = Decimal(0)
) -> Column:
    """Classify spending as over budget, under budget, or on track within a relative ``tolerance``."""
    over, under, on_track = BUDGET_STATUSES
    return (
        when(actual > budget * lit(1 + tolerance), over)
        .when(actual < budget * lit(1 - tolerance), under)
        .otherwise(on_track)
    )
