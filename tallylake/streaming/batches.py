"""Process a stream's available data in micro-batches, then stop."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallylake.lakehouse import Lakehouse
from tallylake.plans.exclusive import exclusive_use

type BatchHandler = Callable[[DataFrame, str], None]

# PySpark starts its Py4J callback server on first use, and that startup is not thread-safe.
_callback_lock = threading.Lock()


def process_available_batches(
    lake: Lakehouse, name: str, stream_df: DataFrame, handler: BatchHandler
) -> None:
    """Call ``handler`` with each unprocessed micro-batch of the named stream and its load ID.

    A batch replayed after a restart gets the same load ID. The load ID includes the query ID,
    so a stream that starts over with a new checkpoint can't reuse an old one.

    Raises:
        AlreadyRunningError: If another run is processing the same stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"batch-{query_id[:8]}-{batch_id}")

    with _callback_lock:
        writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", lake.path("checkpoints", name))
    with exclusive_use(lake, name):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
