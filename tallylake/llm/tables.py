"""Read corpus tables from a directory."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.spreading import spread

_MIN_TEXTS_PER_TASK = 200


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table of texts, repartitioning it if its file layout would leave most cores idle."""
    df = read_table(spark, input_dir, name)
    return spread(
        df, f"{input_dir}/{name}.parquet", least_rows_per_task=_MIN_TEXTS_PER_TASK
    )
