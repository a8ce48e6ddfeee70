"""Track model evaluation metrics on held-out data."""

import logging

from tallylake.lakehouse import Lakehouse
from tallylake.monitoring.journal import EventLog

log = logging.getLogger(__name__)

MODEL_QUALITY = EventLog(
    "model_quality",
    "model string, measure string, value double, held_out_rows bigint, fitted_at timestamp",
)


def log_model_metric(
    lake: Lakehouse,
    model_name: str,
    metric_name: str,
    value: float | None,
    held_out_rows: int,
) -> None:
    """Log an evaluation metric and append it to the ``model_quality`` table."""
    log.info(
        "%s: %s of %s on %d held-out rows",
        model_name,
        metric_name,
        value,
        held_out_rows,
    )
    MODEL_QUALITY.record(lake, model_name, metric_name, value, held_out_rows, lake.now)
