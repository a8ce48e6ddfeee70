from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit, raise_error

from tallylake.sources import storage
from tallylake.sources.endpoints import Endpoint
from tallylake.sources.spreading import spread
from tallylake.sources.tables import append, read_rows, read_table, replace_table
from tests.comparison import get_physical_plan, values


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def test_read_table_returns_none_if_missing_and_raises_if_corrupt(spark, tmp_path):
    assert read_table(spark, str(tmp_path / "absent")) is None
    assert read_table(spark, str(tmp_path)) is None

    # Dummy content that is not valid Parquet.
    (tmp_path / "part-0.parquet").write_text("this is no table")
    with pytest.raises(Exception, match="footer"):
        read_table(spark, str(tmp_path))


def test_replace_table_overwrites_schema_and_preserves_data_on_failure(spark, path):
    replace_table(spark.range(3), path)
    replace_table(spark.range(1).selectExpr("'new' AS label"), path)
    with pytest.raises(Exception, match="on purpose"):
        replace_table(
            spark.range(1).select(raise_error("on purpose").cast("int")), path
        )

    assert values(read_table(spark, path)) == [("new",)]


def test_append_supports_schema_evolution_and_is_idempotent(spark, path):
    append(spark.range(1), path, "first")
    for _ in range(2):
        append(spark.range(1, 2).withColumn("note", lit("later")), path, "second")

    assert values(read_rows(spark, path)) == [(0, None), (1, "later")]


def test_table_with_stored_schema_is_planned_without_reading_data_files(spark, path):
    append(spark.range(1), path, "first")
    for file in Path(path).rglob("*.parquet"):
        # Dummy content that is not valid Parquet.
        file.write_text("this is no table")
    assert read_rows(spark, path).columns == ["id"]


@pytest.mark.parametrize(
    ("row_count", "files", "is_spread"),
    [(99_000, 1, True), (99_000, 40, False), (900, 1, False)],
)
def test_repartitions_only_large_inputs_with_few_row_groups(
    spark, path, row_count, files, is_spread
):
    spark.range(row_count, numPartitions=files).write.parquet(path)
    assert (
        "Exchange" in get_physical_plan(spread(spark.read.parquet(path), path))
    ) == is_spread


def test_endpoint_forwards_options_and_omits_them_from_repr(spark, path):
    endpoint = Endpoint("json", {"path": path})
    endpoint.append(spark.range(2))

    assert values(endpoint.read(spark)) == [(0,), (1,)]
    assert path not in repr(endpoint)


def test_shared_dir_must_be_configured_on_cluster():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {}
    with pytest.raises(ValueError, match=storage.CHECKPOINT_OPTION):
        storage.get_shared_dir(session)

    session.conf = {storage.CHECKPOINT_OPTION: "hdfs:///shared/"}
    assert storage.get_shared_dir(session) == "hdfs:///shared"
