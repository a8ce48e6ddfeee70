import random
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial

import pytest

from tallylake.functions import accounting
from tallylake.functions.money import (
    percent,
    rounded_percent,
    rounded_ratio,
    whole_units,
)

TOTAL = "decimal(38,2)"


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_rounds_half_up_without_double_rounding(apply, places):
    rng = random.Random(places)
    half = Decimal(5).scaleb(-places - 1)
    divisor = Decimal(10**12)
    pairs = [
        (half * divisor + Decimal(delta), divisor) for delta in ("-0.01", "0", "0.01")
    ]
    pairs += [(-dividend, divisor) for dividend, _ in pairs]
    pairs += [
        (
            Decimal(rng.randint(-(10**24), 10**24)) / 100,
            Decimal(rng.randint(1, 10**9)) / 100,
        )
        for _ in range(300)
    ]
    with localcontext(prec=80):
        expected = [
            (a / b).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
            for a, b in pairs
        ]
    assert apply(partial(rounded_ratio, places=places), pairs, TOTAL, TOTAL) == expected


@pytest.mark.parametrize("share", [percent, rounded_percent])
def test_percent_is_null_for_zero_denominator_or_null_numerator(apply, share):
    assert apply(share, [(1, 8), (1, 0), (None, 1)], TOTAL, TOTAL) == [12.5, None, None]


def test_whole_units(apply):
    assert apply(whole_units, map(Decimal, ["2.50", "-2.50", "2.49"]), TOTAL) == [
        3,
        -3,
        2,
    ]


def test_aging_bucket_boundaries(apply):
    buckets = {
        -5: "CURRENT",
        0: "CURRENT",
        1: "1_30_DAYS",
        30: "1_30_DAYS",
        31: "31_60_DAYS",
        60: "31_60_DAYS",
        61: "61_90_DAYS",
        90: "61_90_DAYS",
        91: "OVER_90_DAYS",
        None: "OVER_90_DAYS",
    }
    assert apply(accounting.aging_bucket, buckets, "int") == list(buckets.values())


@pytest.mark.parametrize(
    ("function", "meanings"),
    [
        (accounting.term_days, {"NET45": 45, "IMMEDIATE": 0, "net45": 30, None: 30}),
        (
            accounting.flow_category,
            {"DR": "REVENUE_INVOICE", "AB": "OTHER", None: "OTHER"},
        ),
        (accounting.product_name, {"5114": "Yogurt", "511": "Other"}),
    ],
)
def test_code_lookups_match_exactly_or_fall_back_to_default(apply, function, meanings):
    assert apply(function, meanings) == list(meanings.values())


def test_budget_tolerance_bounds_are_inclusive(apply):
    budget_status = partial(accounting.budget_status, tolerance=Decimal("0.1"))
    actual_vs_budget = [(89, 100), (90, 100), (110, 100), (111, 100)]
    expected = ["UNDER_BUDGET", "ON_TRACK", "ON_TRACK", "OVER_BUDGET"]
    assert apply(budget_status, actual_vs_budget, TOTAL, TOTAL) == expected
