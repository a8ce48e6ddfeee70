"""Helpers for building small test input datasets. All names, numbers and amounts are synthetic."""

import json
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake import Lakehouse, Settings
from tallylake.sources.inputs import SHARED_TOPIC_TABLES, SOURCE_SCHEMAS, input_schema
from tallylake.sources.topics import HEADERS, LINES, PAYABLES, RECEIVABLES, Topic

SENT_AT = datetime(2025, 6, 1, 8, tzinfo=UTC)

# Shared test settings: the sample's last day, an error threshold that never trips and a dummy salt.
SETTINGS = Settings(
    clock=datetime(2025, 6, 30, 12, tzinfo=UTC),
    refresh_max_error_pct=100,
    masking_salt="demo_salt",
)

MESSAGE_TABLES = (
    *(topic.table for topic in (HEADERS, LINES, RECEIVABLES, PAYABLES)),
    *SHARED_TOPIC_TABLES,
)
INPUT_TABLES = (*MESSAGE_TABLES, *SOURCE_SCHEMAS)


def day(iso_date: str) -> int:
    """Convert an ISO date to days since the epoch, as encoded by the source."""
    return (date.fromisoformat(iso_date) - date(1970, 1, 1)).days


def to_epoch_micros(iso_time: str) -> int:
    """Convert an ISO timestamp in UTC to microseconds since the epoch, as encoded by the source."""
    return (datetime.fromisoformat(iso_time) - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    )


def make_change(at: int | None = 1000, op: str | None = "c", **fields: object) -> dict:
    return {**fields, "__op": op, "__ts_ms": at}


def deletion(at: int | None, **key: object) -> dict:
    return make_change(at, "d", **key)


def _change_factory(**sound: object) -> Callable[..., dict]:
    """Return a factory for CDC events with valid defaults that callers can override."""
    return lambda **fields: make_change(**{**sound, **fields})


header = _change_factory(
    txn_id="T1",
    doc_number="D1",
    doc_type="RV",
    company_code="C1",
    fiscal_year=2025,
    fiscal_period=3,
    posting_date=day("2025-03-10"),
    currency="VND",
    total_debit=100,
    total_credit=100,
    status="POSTED",
)
line = _change_factory(
    gl_id=1,
    txn_id="T1",
    account_id="5111",
    debit_credit="C",
    amount=100,
    cost_center="SALES",
)
_INVOICE_DEFAULTS = {
    "invoice_no": "I1",
    "invoice_date": day("2025-03-10"),
    "due_date": day("2025-04-09"),
    "amount": 100,
    "amount_vnd": 100,
    "currency": "VND",
    "paid_amount": 0,
    "overdue_days": 0,
    "status": "OPEN",
}
make_receivable = _change_factory(ar_id=1, customer_id="K1", **_INVOICE_DEFAULTS)
make_payable = _change_factory(ap_id=1, vendor_id="V1", **_INVOICE_DEFAULTS)
make_customer = _change_factory(
    customer_id="K1", customer_name="Corner Shop", is_active=True
)
vendor = _change_factory(vendor_id="V1", vendor_name="Hill Farm", is_active=True)


def make_fx_quote(
    currency: str | None, rate: float | None, at: str | None = None
) -> dict:
    return {"quote_currency": currency, "vnd_per_unit": rate, "timestamp": at}


def make_export_line(
    doc_number: str, amount: object, posting_date: str = "10/03/2025"
) -> str:
    """Build a CSV export line for a subsidiary sale that debits account 131 and credits 5111."""
    return f"{doc_number},,{posting_date},,,,131,5111,{amount},,VND,1,,S1,,"


class LakehouseHarness:
    """Manages a test input directory and a persistent store. Each write appends one input file."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.input_dir = base_dir / "input"
        self.store_dir = base_dir / "store"
        self.input_dir.mkdir()
        self._files, self._offsets = count(), count()

    def settings(self, **overrides: object) -> Settings:
        return replace(SETTINGS, store_dir=str(self.store_dir), **overrides)

    def lake(self, **overrides: object) -> Lakehouse:
        return Lakehouse(self.spark, str(self.input_dir), self.settings(**overrides))

    def run(
        self, job: Callable, settings: Settings | None = None, **options: object
    ) -> DataFrame:
        return job(
            self.spark, str(self.input_dir), settings or self.settings(), **options
        )

    def run_once(self, job: Callable, **options: object) -> DataFrame:
        """Run a job without the persistent store."""
        return self.run(job, SETTINGS, **options)

    def add(self, table: str, rows: Iterable[dict]) -> Path:
        """Append rows to an input table as a new Parquet file. Missing columns are null."""
        path = (
            self.input_dir / f"{table}.parquet" / f"part-{next(self._files):04}.parquet"
        )
        path.parent.mkdir(exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(input_schema(table)))
        pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
        return path

    def send(
        self, topic: Topic, *records: dict | str | None, **columns: object
    ) -> list[dict]:
        """Append records or raw payloads at the next Kafka offsets and return the bronze rows."""
        rows = [
            {
                "raw_payload": (
                    json.dumps(record) if isinstance(record, dict) else record
                ),
                "kafka_partition": 0,
                "kafka_offset": next(self._offsets),
                "kafka_timestamp": SENT_AT,
                "ingested_at": SENT_AT,
                "topic": topic.name,
                **columns,
            }
            for record in records
        ]
        self.add(topic.shared_table or topic.table, rows)
        return rows

    def spoil(self, table: str) -> None:
        """Corrupt an input table by adding a non-Parquet file with dummy content."""
        self.add(table, []).write_text("this is no table")
