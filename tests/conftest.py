import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallylake import build_session, set_default_settings
from tallylake.plans.refresh import lakehouse_refresh
from tallylake.sources import topics
from tests.books import (
    SETTINGS,
    LakehouseHarness,
    make_customer,
    header,
    line,
    to_epoch_micros,
    make_payable,
    make_receivable,
    vendor,
)

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # The test tables are too small for the optimizing JIT compiler (C2) to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    previous_settings = set_default_settings(SETTINGS)
    yield session
    set_default_settings(previous_settings)
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """Sample input directory with a few thousand messages and every kind of data quality issue."""
    return str(data_dir / "sf0.01")


@pytest.fixture
def books(spark: SparkSession, tmp_path: Path) -> LakehouseHarness:
    """Harness with an empty input directory and an empty store."""
    return LakehouseHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def refreshed(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> LakehouseHarness:
    """Refreshed store with a sale, a purchase, their invoices and a budget. Treat as read-only."""
    harness = LakehouseHarness(spark, tmp_path_factory.mktemp("refreshed"))
    harness.send(
        topics.HEADERS,
        header(txn_id="T1"),
        header(txn_id="T2", doc_type="KR"),
        header(txn_id="T3", status="DRAFT"),
    )
    expense = {"txn_id": "T2", "account_id": "6411", "debit_credit": "D"}
    harness.send(
        topics.LINES,
        line(gl_id=1, amount=100.25, _updated_at=to_epoch_micros("2025-06-30T11:25")),
        line(gl_id=2, amount=1, amount_vnd=200.25),
        line(gl_id=3, account_id="5121", amount=70),
        line(gl_id=4, account_id="131", debit_credit="D", cost_center=None),
        line(gl_id=5, txn_id="T3"),
        line(gl_id=6, **expense, amount=30),
        line(gl_id=7, **expense, amount=5, cost_center="ADMIN"),
    )
    harness.send(
        topics.RECEIVABLES,
        make_receivable(
            ar_id=1, overdue_days=5, updated_at=to_epoch_micros("2025-06-30T11:24:59")
        ),
        make_receivable(ar_id=2, overdue_days=10, paid_amount=25),
        make_receivable(ar_id=3, status="PAID"),
        make_receivable(ar_id=4, customer_id="K9"),
    )
    harness.send(topics.PAYABLES, make_payable(amount=0, amount_vnd=0))
    harness.send(topics.CUSTOMERS, make_customer(email="shop@example.com"))
    harness.send(topics.VENDORS, vendor(bank_account="0000 1111"))
    budget_period = {"fiscal_year": 2025, "month": 3}
    harness.send(
        topics.BUDGET_PLAN,
        {
            "budget_id": "B1",
            "cost_center": "SALES",
            "budget_amount": 90,
            **budget_period,
        },
        {
            "budget_id": "B2",
            "cost_center": "PLANT",
            "budget_amount": 50,
            **budget_period,
        },
    )
    assert harness.run(lakehouse_refresh).filter("status <> 'OK'").isEmpty()
    return harness


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator:
    """Yield a setter for Spark session configs and restore the original values after the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
