"""External sources and sinks accessed through Spark connectors: brokers, databases and files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source format and its options, which are passed through unchanged.

    For example ``Endpoint("kafka", {"kafka.bootstrap.servers": ...})``,
    ``Endpoint("jdbc", {"url": ..., "dbtable": ...})`` or ``Endpoint("json", {"path": ...})``.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()

    def stream(self, spark: SparkSession, **defaults: str) -> DataFrame:
        """Read the endpoint as a stream. Its own options override ``defaults``."""
        return (
            spark.readStream.format(self.format)
            .options(**{**defaults, **self.options})
            .load()
        )

    def append(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()


def to_json_object(columns: Sequence[Column | str]) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def publish(
    df: DataFrame, key: Column, value: Column, topic: str, sink: Endpoint
) -> None:
    """Publish each row as a message, using the columns that a broker connector expects."""
    sink.append(
        df.select(lit(topic).alias("topic"), key.alias("key"), value.alias("value"))
    )
