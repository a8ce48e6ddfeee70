import base64
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallylake.cli import build_parser, main
from tallylake.monitoring.job_metrics import JOB_METRICS
from tallylake.operators.frames import create_local_df
from tallylake.silver.read import all_rows
from tallylake.silver.tables import PAYABLES
from tallylake.sources.endpoints import Endpoint
from tallylake.streaming.ingest import bronze_path
from tests.books import SENT_AT
from tests.comparison import assert_matches_definition, values


def run(harness, job: str, *options: str) -> int:
    path_options = [
        "--input",
        str(harness.input_dir),
        "--store",
        str(harness.store_dir),
    ]
    return main([job, *path_options, "--clock", "2025-06-30T12:00", *options])


@pytest.mark.parametrize(
    ("arguments", "status", "shown"),
    [
        (["dq_health_gate"], 1, "TOTAL"),
        (["dq_health_gate", "--max-error-pct", "10"], 0, "TOTAL"),
        (["freshness_sla_check"], 1, "SLA_BREACH"),
        (["adhoc_sql", "--statement", "SELECT nothing"], 1, "cannot be resolved"),
    ],
)
def test_check_sets_exit_code_and_prints_result(
    refreshed, capsys, arguments, status, shown
):
    assert run(refreshed, *arguments) == status
    assert shown in "".join(capsys.readouterr())


def test_writes_output_and_records_job_metrics(spark, refreshed, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--columns",
        "txn_id,status",
        "--row-count",
        "1",
        "--output",
        output_path,
    ]

    assert run(refreshed, "table_preview", "--track", *options) == 0
    assert values(spark.read.parquet(output_path)) == [("T1", "POSTED")]
    runs = values(JOB_METRICS.read(refreshed.lake()), "job_name", "row_count")
    assert ("table_preview", 1) in runs


def test_ingestion_runs_continuously_until_stopped(spark, tmp_path, set_option):
    set_option("spark.sql.streaming.schemaInference", True)
    broker, bronze, checkpoint = (
        str(tmp_path / name) for name in ("broker", "bronze", "progress")
    )
    options = [
        "--broker",
        f"parquet;path={broker}",
        "--bronze",
        bronze,
        "--checkpoints",
        checkpoint,
    ]

    def produce(offset: int) -> None:
        schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
        message_df = create_local_df(
            spark, [(None, "đ".encode(), 0, offset, SENT_AT)], schema
        )
        message_df.write.mode("append").parquet(broker)

    produce(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            main, ["ingest", *options, "--topics", "a", "--interval", "1 second"]
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            produce(1)
            query.processAllAvailable()
        finally:
            query.stop()

    assert future.result() == 0
    bronze_df = spark.read.parquet(bronze_path(bronze, "a"))
    assert values(bronze_df, "kafka_offset", "raw_payload") == [(0, "đ"), (1, "đ")]


def test_bronze_can_be_streamed_from_external_source(
    books, set_option, sample, tmp_path
):
    set_option("spark.sql.streaming.schemaInference", True)
    source_path = str(tmp_path / "elsewhere")
    books.spark.read.parquet(f"{sample}/ap_bronze.parquet").write.orc(source_path)

    assert (
        run(books, "silver_payables", "--source", f"ap_bronze=orc;path={source_path}")
        == 0
    )
    assert_matches_definition(
        all_rows(books.lake(), PAYABLES), "silver_payables", sample
    )


def test_parses_sink_and_key_options(tmp_path):
    # The key and broker addresses are dummy test values.
    key_file = tmp_path / "key"
    key_file.write_bytes(base64.b64encode(bytes(16)))
    parse = build_parser().parse_args

    assert parse(
        ["encrypt_bank_accounts", "--input", "x", "--key", str(key_file)]
    ).key == bytes(16)
    sink = parse(
        ["fx_rate_publish", "--input", "x", "--sink", "kafka;servers=a:1,b:2"]
    ).sink
    assert sink == Endpoint("kafka", {"servers": "a:1,b:2"})
    with pytest.raises(SystemExit):
        parse(["encrypt_bank_accounts", "--input", "x"])
