"""Job discovery and the conditions that mark a run as failed."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

type Job = Callable[..., DataFrame]

# Packages scanned for jobs.
_PACKAGES = (
    "controls explore feeds gold learning monitoring open_items plans privacy quality reports "
    "silver streaming"
).split()

# SQL predicate for each check job. The run fails if any result row matches.
FAILURE_CONDITIONS = {
    "silver_batch_run": "status = 'FAILED'",
    "dq_health_gate": "NOT passed",
    "transactions_expectation_suite": "dataset = 'silver' AND NOT suite_success",
    "gold_build_run": "status = 'FAILED'",
    "gold_column_tests": "NOT passed",
    "lakehouse_refresh": "status = 'FAILED'",
    "freshness_sla_check": "NOT all_ok",
}


@cache
def all_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions that take ``spark, input_dir, settings`` first."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:3] == [
                "spark",
                "input_dir",
                "settings",
            ] and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _PACKAGES:
        package = importlib.import_module(f"tallylake.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def has_failed(job_name: str, result: DataFrame) -> bool:
    """Return whether the job has a failure condition and any result row matches it."""
    return (
        job_name in FAILURE_CONDITIONS
        and not result.filter(FAILURE_CONDITIONS[job_name]).isEmpty()
    )
