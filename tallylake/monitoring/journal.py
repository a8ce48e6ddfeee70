"""Append-only event logs. Writes are best-effort, so a failed write does not fail the job."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallylake.lakehouse import Lakehouse
from tallylake.operators.frames import create_local_df
from tallylake.sources.tables import LOAD_ID_COLUMN, append, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventLog:
    """An event table under the store's ``logs`` directory, defined by its name and schema."""

    name: str
    schema: str

    def record(self, lake: Lakehouse, *values: object) -> None:
        """Append one event. Write failures are logged, not raised."""
        event = create_local_df(lake.spark, [values], self.schema)
        try:
            append(event, lake.path("logs", self.name))
        except Exception:
            log.exception("An event could not be added to %s: %s", self.name, values)

    def read(self, lake: Lakehouse) -> DataFrame:
        """Return all recorded events."""
        events = read_table(lake.spark, lake.path("logs", self.name), self.schema)
        return (
            create_local_df(lake.spark, [], self.schema)
            if events is None
            else events.drop(LOAD_ID_COLUMN)
        )
