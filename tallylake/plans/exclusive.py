"""Lease-based locks that give a run exclusive use of tables, even across Spark applications."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tallylake.lakehouse import Lakehouse
from tallylake.sources import storage
from tallylake.sources.tables import replace_table

log = logging.getLogger(__name__)

DEFAULT_LEASE_SECONDS = 120

_CANCEL_INTERVAL_SECONDS = 0.05


class AlreadyRunningError(RuntimeError):
    """Another run holds the lock on the tables."""


class LeaseLostError(RuntimeError):
    """A run could not renew its lease and was stopped before another could acquire the lock."""


@contextmanager
def exclusive_use(
    lake: Lakehouse,
    subject: str = "store",
    lease_seconds: float = DEFAULT_LEASE_SECONDS,
) -> Iterator[None]:
    """Hold an exclusive lock on a store, or one of its streams, for the duration of the block.

    A run writes its lock file before checking for others, so if two start concurrently, at
    least one detects the other. The lease is renewed while the run is alive. A killed run's
    lock file is ignored once its lease expires. A one-off store needs no lock because no other
    run knows about it.

    Raises:
        AlreadyRunningError: If another run holds the lock.
        LeaseLostError: If renewals failed for most of the lease duration. The block's Spark
            jobs are cancelled from then on.
    """
    if lake.is_one_off:
        yield
        return

    spark = lake.spark
    lock_dir = lake.path("locks", subject)
    name = storage.unique_name("claim")
    renewer = _LeaseRenewer(spark, lock_dir, name, lease_seconds)
    storage.touch(spark, renewer.claim)
    renewer.start()
    spark.sparkContext.addJobTag(name)
    try:
        locks = storage.list_entries(spark, lock_dir)
        expiry_cutoff_ms = locks.pop(name) - lease_seconds * 1000
        if conflicts := [
            lock for lock, renewed_at in locks.items() if renewed_at > expiry_cutoff_ms
        ]:
            raise AlreadyRunningError(f"Another run holds {lock_dir}/{conflicts[0]}")
        yield
    finally:
        renewer.finished.set()
        renewer.join()
        spark.sparkContext.removeJobTag(name)
        if renewer.has_lost:
            raise LeaseLostError(f"{renewer.claim} could not be renewed")
        fs, lock_path = storage.resolve_hadoop_path(spark, renewer.claim)
        fs.delete(lock_path, False)


def table_write_lock(lake: Lakehouse, path: str) -> AbstractContextManager[None]:
    """Return a context manager that holds the write lock for one stored table."""
    return exclusive_use(lake, "-".join(path.split("/")[-2:]))


def overwrite_with_lock(
    lake: Lakehouse, layer: str, name: str, df: DataFrame
) -> DataFrame:
    """Overwrite a table while holding its write lock, and return the stored rows."""
    with table_write_lock(lake, lake.path(layer, name)):
        return replace_table(df, lake.path(layer, name))


class _LeaseRenewer(threading.Thread):
    """Renews a lease, and cancels the jobs tagged with its name once it may have expired."""

    def __init__(
        self, spark: SparkSession, lock_dir: str, name: str, lease_seconds: float
    ):
        super().__init__(name=name, daemon=True)
        self.claim = f"{lock_dir}/{name}"
        self.finished = threading.Event()
        self.has_lost = False
        self._spark = spark
        self._lease_seconds = lease_seconds

    def run(self) -> None:
        renewed_at = time.time()
        while not self.has_lost and not self.finished.wait(self._lease_seconds / 8):
            attempted_at = time.time()
            succeeded = self._renew()
            self.has_lost = time.time() - renewed_at > 0.75 * self._lease_seconds
            renewed_at = attempted_at if succeeded else renewed_at
        while not self.finished.wait(_CANCEL_INTERVAL_SECONDS):
            self._spark.sparkContext.cancelJobsWithTag(self.name)

    def _renew(self) -> bool:
        try:
            storage.touch(self._spark, self.claim)
        except Py4JError:
            log.exception("%s could not be renewed", self.claim)
            return False
        return True
