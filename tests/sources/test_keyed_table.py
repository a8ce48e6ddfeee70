import random
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.changes import newest_per_key
from tallylake.operators.frames import create_local_df
from tallylake.sources import storage, tables
from tallylake.sources.folders import get_staging_dir
from tallylake.sources.keyed_table import KeyedTable
from tallylake.streaming.upserts import staged_upserts
from tests.comparison import values
from tests.faults import Crash, crashing

SCHEMA = "id bigint, month string, amount bigint"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), ["id"], {"month": "string"})


def upsert(table: KeyedTable, load_id: str, *rows: tuple, combine=None) -> None:
    table.upsert(create_local_df(table.spark, rows, SCHEMA), load_id, combine)


def content(table: KeyedTable) -> list[tuple]:
    return values(table.read(), "id", "month", "amount")


def added_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "month").agg(F.sum("amount").alias("amount"))


def test_upserts_match_dict_update_semantics(table):
    rng, expected = random.Random(1), {}
    for load_number in range(3):
        keys = rng.sample([None, *range(30)], 16)
        rows = {
            key: (key, rng.choice(["2025-01", "2025-02", None]), load_number)
            for key in keys
        }
        upsert(table, f"load-{load_number}", *rows.values())
        expected |= rows
    assert sorted(content(table), key=str) == sorted(expected.values(), key=str)


def test_upsert_rewrites_only_affected_partitions_and_clears_emptied_ones(table):
    table = replace(table, full_bytes=0)
    upsert(table, "first", (1, "2025-01", 1), (2, "2025-02", 2))
    unaffected_files = set(Path(table.path).glob("month=2025-02/*/*.parquet"))
    upsert(table, "second", (1, "2025-02", 5), (3, "2025-02", 3))

    assert content(table) == [(1, "2025-02", 5), (2, "2025-02", 2), (3, "2025-02", 3)]
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    assert sorted(pq.read_table(table.path)["id"].to_pylist()) == [1, 2, 3]


def test_small_loads_are_compacted(table):
    for load_number in range(5):
        upsert(
            table,
            f"load-{load_number}",
            (load_number, "2025-01", 1),
            (-1 - load_number, None, 1),
        )

    assert len(content(table)) == 10
    assert len(list(Path(table.path).parent.rglob("*.parquet"))) == 2


@pytest.mark.parametrize(
    ("module", "step", "when"),
    [
        (storage, "write_text", lambda spark, path, text: path.endswith("staged")),
        (tables, "write_partitions", None),
        (storage, "touch", lambda spark, path: path.endswith("done")),
    ],
    ids=["while staging", "before publishing", "after publishing"],
)
def test_retrying_interrupted_load_is_idempotent(table, module, step, when):
    upsert(table, "first", (1, "2025-01", 1))
    with crashing(module, step, when), pytest.raises(Crash):
        upsert(table, "second", (1, "2025-01", 10), combine=added_up)
    for _ in range(2):
        upsert(table, "second", (1, "2025-01", 10), combine=added_up)

    assert content(table) == [(1, "2025-01", 11)]


def test_next_upsert_commits_pending_staged_load(table):
    upsert(table, "first", (1, "2025-01", 1))
    with crashing(tables, "write_partitions"), pytest.raises(Crash):
        upsert(table, "second", (1, "2025-01", 10), combine=added_up)
    upsert(table, "third", (1, "2025-01", 100), combine=added_up)

    assert content(table) == [(1, "2025-01", 111)]


def greatest(rows: DataFrame) -> DataFrame:
    return newest_per_key(rows, ["id"], ["month", "amount"], "amount")


def make_upsert_batch(table: KeyedTable, batch_number: int) -> DataFrame:
    """Build a batch that inserts a new key and updates key 0 with a different month."""
    rows = [
        (0, f"2025-0{batch_number}", batch_number),
        (batch_number, "2025-01", batch_number),
    ]
    return create_local_df(table.spark, rows, SCHEMA)


def test_staged_batches_merge_in_two_upserts_and_keep_separate_load_partitions(
    books, table
):
    table = replace(table, full_bytes=0)
    patcher = mock.patch.object(
        KeyedTable, "upsert", autospec=True, side_effect=KeyedTable.upsert
    )
    with patcher as spy, staged_upserts(books.lake(), table, greatest) as process_batch:
        for batch_number in range(1, 5):
            process_batch(
                make_upsert_batch(table, batch_number), f"batch-{batch_number}"
            )

    assert spy.call_count == 2
    assert content(table) == [
        (0, "2025-04", 4),
        *((n, "2025-01", n) for n in range(1, 5)),
    ]
    assert len(list(Path(table.path).glob("month=2025-01/load_id=*"))) == 4
    assert not list(Path(get_staging_dir(table.path)).rglob("*.parquet"))


def test_pending_batches_are_merged_exactly_once_on_restart(books, table):
    with pytest.raises(Crash), staged_upserts(
        books.lake(), table, greatest
    ) as process_batch:
        process_batch(make_upsert_batch(table, 1).limit(0), "batch-1")
        process_batch(make_upsert_batch(table, 2), "batch-2")
        process_batch(make_upsert_batch(table, 3), "batch-3")
        raise Crash
    with staged_upserts(books.lake(), table, greatest):
        pass
    with crashing(KeyedTable, "upsert"), staged_upserts(books.lake(), table, greatest):
        pass

    assert content(table) == [(0, "2025-03", 3), (2, "2025-01", 2), (3, "2025-01", 3)]


def test_retrying_first_load_into_empty_table_is_idempotent(table):
    upsert(table, "empty")
    assert table.exists()
    assert table.read() is None

    with crashing(storage, "touch"), pytest.raises(Crash):
        upsert(table, "first", (1, "2025-01", 1), combine=added_up)
    upsert(table, "first", (1, "2025-01", 1), combine=added_up)
    assert content(table) == [(1, "2025-01", 1)]
