"""Tests for holdout performance, label leakage and reuse of saved models."""

from bisect import bisect_left, bisect_right
from statistics import mean

import pytest

from tallylake.learning.late_payment import predict_late_payment
from tallylake.learning.quality import MODEL_QUALITY
from tallylake.learning.repairs import suggest_cost_center, suggest_ledger_account
from tallylake.sources.topics import CUSTOMERS, LINES, RECEIVABLES
from tests.books import (
    make_customer,
    day,
    deletion,
    line,
    to_epoch_micros,
    make_receivable,
)
from tests.comparison import values

BEFORE_CUTOFF = to_epoch_micros("2025-01-01")
AFTER_CUTOFF = to_epoch_micros("2025-05-01")
CHART_OF_ACCOUNTS = [
    {"account_id": account, "allows_cost_center": True} for account in ("5111", "6411")
]


def test_late_payment_model_meets_min_auc(spark, books, data_dir):
    scored_df = predict_late_payment(spark, str(data_dir / "sf0.1"), books.settings())
    labeled_scores = values(scored_df, "was_late", "late_probability")
    on_time_scores = sorted(
        score for was_late, score in labeled_scores if was_late is False
    )
    auc = mean(
        (bisect_left(on_time_scores, score) + bisect_right(on_time_scores, score))
        / 2
        / len(on_time_scores)
        for was_late, score in labeled_scores
        if was_late
    )

    assert all(0 <= score <= 1 for _, score in labeled_scores)
    assert auc >= 0.70
    assert values(MODEL_QUALITY.read(books.lake()), "value") == [
        (pytest.approx(auc, abs=0.01),)
    ]


@pytest.mark.parametrize(
    ("job", "least_accuracy"),
    [(suggest_cost_center, 0.60), (suggest_ledger_account, 0.75)],
)
def test_suggestions_meet_min_accuracy(spark, books, data_dir, job, least_accuracy):
    rows = values(job(spark, str(data_dir / "sf0.1"), books.settings()))
    accuracy = mean(
        label == prediction
        for _, usage, label, prediction, _ in rows
        if usage == "TEST"
    )

    assert all(
        prediction is not None and 0 <= confidence <= 1
        for *_, prediction, confidence in rows
    )
    assert accuracy >= least_accuracy
    assert values(MODEL_QUALITY.read(books.lake()), "value") == [
        (pytest.approx(accuracy),)
    ]


def test_scores_have_no_label_leakage_and_saved_model_reproduces_them(books):
    training_dates = {"invoice_date": day("2024-03-01"), "due_date": day("2024-03-31")}
    books.send(CUSTOMERS, make_customer())
    books.send(
        RECEIVABLES,
        make_receivable(ar_id=1, customer_id="slow", **training_dates),
        make_receivable(
            ar_id=2,
            customer_id="prompt",
            cleared_date=day("2024-03-05"),
            **training_dates,
        ),
        make_receivable(ar_id=3, customer_id="slow"),
        make_receivable(
            ar_id=4, customer_id="slow", cleared_date=day("2025-03-11"), status="PAID"
        ),
        make_receivable(ar_id=5, customer_id="prompt"),
        make_receivable(ar_id=6, customer_id=None, amount=None, amount_vnd=None),
    )
    scores = dict(values(books.run(predict_late_payment), "ar_id", "late_probability"))
    assert scores[3] == scores[4] > scores[6] > scores[5]

    books.send(
        RECEIVABLES,
        make_receivable(ar_id=7, customer_id="slow"),
        deletion(2000, ar_id=1),
    )
    rescored_df = books.run(
        predict_late_payment, model_dir=books.lake().path("models", "late_payment")
    )
    assert dict(values(rescored_df, "ar_id", "late_probability")) == {
        **scores,
        7: scores[3],
    }


def test_account_suggestions_use_case_insensitive_text_without_label_leakage(books):
    before_cutoff = {"created_at": BEFORE_CUTOFF}
    after_cutoff = {"created_at": AFTER_CUTOFF}
    books.add("chart_of_accounts", CHART_OF_ACCOUNTS)
    books.send(
        LINES,
        *(
            line(gl_id=n, account_id="5111", item_text=f"milk {n}", **before_cutoff)
            for n in range(5)
        ),
        *(
            line(gl_id=n, account_id="6411", item_text="office rent", **before_cutoff)
            for n in range(5, 9)
        ),
        line(gl_id=10, account_id="9999", item_text="  OFFICE Rent ", **before_cutoff),
        line(gl_id=11, account_id="5111", item_text="office rent", **after_cutoff),
        line(gl_id=12, account_id=None, item_text=None, **after_cutoff),
    )
    assert values(
        books.run(suggest_ledger_account), "gl_id", "usage", "suggested_account"
    ) == [
        (10, "REPAIR", "6411"),
        (11, "TEST", "6411"),
        (12, "REPAIR", "5111"),
    ]

    books.send(LINES, *(deletion(2000, gl_id=n) for n in range(9)))
    model_dir = books.lake().path("models", "account_id_suggestions")
    rescored_df = books.run(suggest_ledger_account, model_dir=model_dir)
    assert values(rescored_df, "gl_id", "suggested_account") == [
        (10, "6411"),
        (11, "6411"),
        (12, "5111"),
    ]


def test_suggestion_is_null_without_training_data(books):
    books.add("chart_of_accounts", CHART_OF_ACCOUNTS)
    books.send(LINES, line(cost_center=None))
    assert values(books.run(suggest_cost_center)) == [(1, "REPAIR", None, None, 0.0)]
