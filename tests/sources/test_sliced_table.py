from pathlib import Path

import pytest

from tallylake.operators.frames import create_local_df
from tallylake.silver.load import quarantine_table
from tallylake.silver.tables import GENERAL_LEDGER
from tallylake.sources import tables
from tallylake.sources.inputs import MESSAGE_KEY
from tallylake.sources.sliced_table import KeyPartitionedTable
from tests.comparison import count_scanned_rows, values
from tests.faults import Crash, crashing


@pytest.fixture
def table(spark, tmp_path) -> KeyPartitionedTable:
    return KeyPartitionedTable(
        spark, str(tmp_path / "table"), "at div 10", near="at", max_files=3
    )


def append_absent_rows(table: KeyPartitionedTable, *rows: tuple) -> int:
    return table.append_absent(
        create_local_df(table.spark, rows, "id int, at bigint"), ["id"]
    )


def files(table: KeyPartitionedTable) -> set[Path]:
    return set(Path(table.path).parent.rglob("*.parquet"))


def test_only_absent_keys_are_appended(table):
    assert append_absent_rows(table, (1, -11), (1, -11), (2, 25), (3, None)) == 3
    assert append_absent_rows(table, (2, 25), (3, None), (4, 25)) == 1
    assert append_absent_rows(table, (1, -11), (3, None), (4, 25)) == 0
    assert values(table.read()) == [(1, -11), (2, 25), (3, None), (4, 25)]


def test_rows_scanned_per_batch_do_not_grow_with_table_size(spark, books):
    quarantine = quarantine_table(books.lake(), GENERAL_LEDGER)
    start_offsets = [0, 232_261, 2_147_000_000]

    def make_batch(batch_id: int):
        """Build ten new offsets per partition, plus a duplicate of the previous batch's last."""
        deltas = range(10 * batch_id, 10 * batch_id + 11)
        rows = [
            (n, start + delta)
            for n, start in enumerate(start_offsets)
            for delta in deltas
        ]
        return create_local_df(spark, rows, "kafka_partition int, kafka_offset bigint")

    quarantine.append_absent(make_batch(0), MESSAGE_KEY)
    for batch_id in range(1, 5):
        assert count_scanned_rows(quarantine.rows_near(make_batch(batch_id))) <= 33
        assert quarantine.append_absent(make_batch(batch_id), MESSAGE_KEY) == 30
    assert quarantine.append_absent(make_batch(2), MESSAGE_KEY) == 0


def test_append_compacts_partition_exceeding_max_files(table):
    append_absent_rows(table, (0, 99))
    other_partition_files = files(table)
    for key in range(1, 5):
        append_absent_rows(table, (key, key))

    assert len(files(table)) == 2 and other_partition_files < files(table)
    assert values(table.read(), "id") == [(key,) for key in range(5)]


def test_interrupted_compaction_completes_before_next_append(table):
    append_absent_rows(table, (1, 1))
    append_absent_rows(table, (2, 2))
    with crashing(tables, "write_partitions"), pytest.raises(Crash):
        table.folders.compact()
    assert values(table.read()) == [(1, 1), (2, 2)]

    append_absent_rows(table, (2, 2), (3, 3))
    table.folders.compact()
    assert values(table.read()) == [(1, 1), (2, 2), (3, 3)]
    assert len(files(table)) == 1
