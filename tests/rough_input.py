"""Generate a synthetic test copy of the sample tables that is far dirtier than any real feed."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.books import INPUT_TABLES, MESSAGE_TABLES, LakehouseHarness

# To simulate skew, about a third of the records share one value for each of these fields.
_HOT_KEY_FIELDS = (
    "txn_id",
    "gl_id",
    "ar_id",
    "doc_number",
    "reference",
    "account_id",
    "customer_id",
    "vendor_id",
    "invoice_no",
    "assignment",
    "budget_id",
)
_EDGE_CASE_TEXTS = (
    "",
    " ",
    "ALL",
    "UNKNOWN",
    "null",
    "true",
    "[x",
    "đ\U0001f95b",
    "～",
    'a,"b"\n',
)


def _corrupt_value(value: object, rng: random.Random) -> object:
    if isinstance(value, str):
        return rng.choice([None, value.lower(), f"{value} ", *_EDGE_CASE_TEXTS])
    if isinstance(value, float):
        return rng.choice([None, "n/a", 0, -value, 0.5, 0.01])
    if isinstance(value, bool):
        return rng.choice([None, "n/a", not value])
    return rng.choice([None, "n/a", 0, -1]) if isinstance(value, int) else value


def _corrupt_payload(
    payload: str | None, hot_keys: dict, rng: random.Random
) -> str | None:
    try:
        record = json.loads(payload)
        fields = list(record.keys())
    except (TypeError, ValueError, AttributeError):
        return payload
    for field in fields:
        if (
            field in _HOT_KEY_FIELDS
            and record[field] is not None
            and rng.random() < 1 / 3
        ):
            record[field] = hot_keys.setdefault(field, record[field])
        elif rng.random() < 0.03:
            record[field] = _corrupt_value(record[field], rng)
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def add_corrupted_sample(
    harness: LakehouseHarness, sample_dir: str | Path, seed: int = 1, files: int = 1
) -> None:
    """Add the sample rows with hot keys, corrupted fields and duplicates, shuffled across files."""
    rng, hot_keys = random.Random(seed), {}
    for table in INPUT_TABLES:
        rows = pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        if table in MESSAGE_TABLES:
            distinct_rows = {tuple(row.values()): row for row in rows}.values()
            rows = [
                {
                    **row,
                    "raw_payload": _corrupt_payload(row["raw_payload"], hot_keys, rng),
                }
                for row in distinct_rows
            ]
            rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        for file_index in range(files):
            harness.add(table, rows[file_index::files])
