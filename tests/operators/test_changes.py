import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallylake.sources.topics import FX_RATES, HEADERS
from tests.books import SENT_AT, LakehouseHarness, deletion, header
from tests.comparison import collect_rows, values

UNREADABLE = {
    "shape": "UNREADABLE",
    "txn_id": None,
    "_cdc_op": None,
    "_is_deleted": None,
}
EXPECTED_FIELDS = {"txn_id": "T1", "status": "POSTED", "_cdc_ts_ms": 1000}

# The malformed payloads are synthetic test data.
CASES = {
    "flat": (
        header(),
        {"shape": "FLAT", "_cdc_op": "c", "_is_deleted": False, **EXPECTED_FIELDS},
    ),
    "wrapped": (
        {"schema": {}, "payload": header()},
        {"shape": "WRAPPED", **EXPECTED_FIELDS},
    ),
    "wrapper's own members": (
        {"status": "VOID", "payload": {"txn_id": "T2"}},
        {"txn_id": "T2", "status": None},
    ),
    "empty payload object": (header(payload={}), {"shape": "WRAPPED", "txn_id": None}),
    "payload that is text": (
        {"payload": "x", **header()},
        {"shape": "FLAT", **EXPECTED_FIELDS},
    ),
    "payload that is a list": (
        {"payload": [{}], **header()},
        {"shape": "FLAT", **EXPECTED_FIELDS},
    ),
    "payload that is null": (
        header(payload=None),
        {"shape": "FLAT", **EXPECTED_FIELDS},
    ),
    "indented": (json.dumps(header(), indent=2), EXPECTED_FIELDS),
    "unknown nested member": (
        {"trace": {"status": "SEEN"}, **header()},
        EXPECTED_FIELDS,
    ),
    "name in another case": ({"TXN_ID": "T1"}, {"shape": "FLAT", "txn_id": None}),
    "empty object": ("{}", {"shape": "FLAT", "_cdc_op": "c", "_is_deleted": False}),
    "long text": (header(header_text="đ" * 50_000), {"header_text": "đ" * 50_000}),
    "no text": (None, UNREADABLE),
    "empty text": ("", UNREADABLE),
    "blank text": ("  ", UNREADABLE),
    "cut off": (json.dumps(header())[:-20], UNREADABLE),
    "last brace missing": (json.dumps({"payload": header()})[:-1], UNREADABLE),
    "markup": ("<html>", UNREADABLE),
    "list of records": (json.dumps([header()]), UNREADABLE),
    "bare null": ("null", UNREADABLE),
    "bare number": ("12", UNREADABLE),
    "single quotes": ("{'txn_id': 'T1'}", UNREADABLE),
    "not a number": ('{"txn_id": "T1", "total_debit": NaN}', UNREADABLE),
    "delete by operation": (
        deletion(5, txn_id="T1"),
        {"_is_deleted": True, "_cdc_op": "d"},
    ),
    "delete by marker": (
        {**header(op="u"), "__deleted": "true"},
        {"_is_deleted": True},
    ),
    "marker in another case": (
        {**header(), "__deleted": "TRUE"},
        {"_is_deleted": False},
    ),
    "null operation": (header(op=None), {"_cdc_op": "c", "_is_deleted": False}),
    "day zero": (header(posting_date=0), {"posting_date": date(1970, 1, 1)}),
    "a day": (header(posting_date=20_000), {"posting_date": date(2024, 10, 4)}),
    "day beyond the calendar": (
        header(posting_date=10**9),
        {"posting_date": None, **EXPECTED_FIELDS},
    ),
    "microseconds": (
        header(entry_date=1_700_000_000_000_001),
        {"entry_date": datetime(2023, 11, 14, 22, 13, 20, 1, tzinfo=UTC)},
    ),
    "exponent": (
        '{"total_debit": 1.23456789E7}',
        {"total_debit": Decimal("12345678.90")},
    ),
    "amount beyond a double": (
        '{"total_debit": 9999999999999999.99}',
        {"total_debit": Decimal("9999999999999999.99")},
    ),
    "amount too large": (
        header(total_debit=1e30),
        {"total_debit": None, **EXPECTED_FIELDS},
    ),
    "word as amount": (
        header(total_debit="n/a"),
        {"total_debit": None, **EXPECTED_FIELDS},
    ),
    "word as amount, wrapped": (
        {"payload": header(total_debit="n/a")},
        {"shape": "WRAPPED", "total_debit": None, **EXPECTED_FIELDS},
    ),
    "object as amount": (
        header(total_debit={"status": "x"}),
        {"total_debit": None, **EXPECTED_FIELDS},
    ),
    "year too large": (
        header(fiscal_year=2**40),
        {"fiscal_year": None, **EXPECTED_FIELDS},
    ),
    "object as text": (
        header(currency={"a": 1}),
        {"currency": None, **EXPECTED_FIELDS},
    ),
    "boolean as text, wrapped": (
        {"payload": header(currency=True)},
        {"currency": None, **EXPECTED_FIELDS},
    ),
    "text that looks like JSON": (
        header(reference='{"a": 1}'),
        {"reference": '{"a": 1}'},
    ),
}


@pytest.fixture(scope="module")
def decoded(spark, tmp_path_factory):
    harness = LakehouseHarness(spark, tmp_path_factory.mktemp("changes"))
    harness.send(HEADERS, *(payload for payload, _ in CASES.values()))
    rows = collect_rows(harness.lake().changes(HEADERS).orderBy("kafka_offset"))
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize("case", CASES)
def test_decoding(decoded, case):
    _, expected = CASES[case]
    assert {column: decoded[case][column] for column in expected} == expected


def test_latest_record_is_selected_by_source_timestamp_then_offset_then_partition(
    books,
):
    books.send(
        HEADERS,
        header(txn_id="late", at=2, reference="wins"),
        header(txn_id="late", at=1),
        header(txn_id="untimed", at=-5, reference="wins"),
        header(txn_id="untimed", at=None),
        header(txn_id="tied"),
        header(txn_id="tied", reference="wins"),
    )
    books.send(
        HEADERS,
        header(txn_id="split", reference="wins"),
        kafka_offset=9,
        kafka_partition=2,
    )
    books.send(HEADERS, header(txn_id="split"), kafka_offset=9, kafka_partition=1)

    assert (
        values(books.lake().current(HEADERS, "reference"), "reference")
        == [("wins",)] * 4
    )


def test_current_records_exclude_deletes_and_null_keys(books):
    books.send(
        HEADERS,
        header(txn_id="gone", at=1),
        deletion(2, txn_id="gone"),
        deletion(1, txn_id="back"),
        header(txn_id="back", at=2),
        header(txn_id=None),
    )
    assert values(books.lake().current(HEADERS)) == [("back",)]


def test_feed_messages_are_ordered_by_kafka_timestamp(books):
    quote = {"quote_currency": "USD", "vnd_per_unit": 2}
    books.send(FX_RATES, quote, kafka_timestamp=SENT_AT.replace(microsecond=1))
    books.send(FX_RATES, {**quote, "vnd_per_unit": 1, "__op": "d"})

    assert values(books.lake().current(FX_RATES, "vnd_per_unit")) == [("USD", 2)]
