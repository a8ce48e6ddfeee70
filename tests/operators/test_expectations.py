from tallylake.operators.expectations import at_least_zero, in_set, not_null, validate
from tallylake.operators.frames import create_local_df
from tests.comparison import values

SCHEMA = "status string, amount int"
SUITE = [
    at_least_zero("amount"),
    in_set("status", ["OPEN", "it's"]),
    not_null("status"),
]


def test_all_expectations_except_not_null_ignore_nulls(spark):
    rows = [("OPEN", 0), ("open", -1), (None, None), ("it's", None), ("", None)]
    assert values(validate(create_local_df(spark, rows, SCHEMA), SUITE)) == [
        ("at_least_zero", "amount", 5, 2, 1, 50.0, False),
        ("in_set", "status", 5, 4, 2, 50.0, False),
        ("not_null", "status", 5, 5, 1, 20.0, False),
    ]


def test_empty_input_passes_all_expectations(spark):
    results = validate(create_local_df(spark, [], SCHEMA), SUITE)
    assert (
        values(results, "element_count", "unexpected_pct", "success")
        == [(0, None, True)] * 3
    )
