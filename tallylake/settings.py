"""Job configuration other than the input directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from tallylake.rule_set import STANDARD_RULES, RuleSet
from tallylake.sources.endpoints import Endpoint

DEFAULT_MAX_ERROR_PCT = 5.0


@dataclass(frozen=True)
class Settings:
    """Options shared by all jobs.

    Attributes:
        store_dir: Root directory of the silver, quarantine and gold tables. Loads write to it and
            all other jobs read from it. If unset, the job is a one-off run that builds the tables
            it needs from the input, in a new directory under ``spark.checkpoint.dir``.
        clock: Timestamp used as the current time, defaulting to the job's start time. Set it
            to make a run reproducible. Naive datetimes are treated as UTC.
        first_day: Start of the date range covered by histories and period reports.
        rules: Validation rules for loads and calculation rules for marts.
        refresh_max_error_pct: Percentage of quarantined records at which a refresh aborts.
        masking_salt: Secret salt used to hash IDs in masked copies.
        sources: Endpoints, by table name, for inputs read from outside the input directory.
        from_mirror: Whether to read current source records from the store's mirror, as of
            its last load, instead of deriving them from a full scan of bronze.
        max_batch_bytes: Maximum input size per micro-batch, in bytes.
        max_batch_files: Maximum number of files per micro-batch. Replaces the byte limit if set.
        parallel_tables: Number of independent tables to load or build in parallel.
    """

    store_dir: str | None = None
    clock: datetime | None = None
    first_day: date = date(2024, 1, 1)
    rules: RuleSet = STANDARD_RULES
    refresh_max_error_pct: float = DEFAULT_MAX_ERROR_PCT
    masking_salt: str | None = field(default=None, repr=False)
    sources: Mapping[str, Endpoint] = field(default_factory=dict)
    from_mirror: bool = False
    max_batch_bytes: int = 500 * 1024 * 1024
    max_batch_files: int | None = None
    parallel_tables: int = 8

    @property
    def now(self) -> datetime:
        """The configured clock, or the current time if unset, in UTC."""
        clock = self.clock or datetime.now(UTC)
        return clock.astimezone(UTC) if clock.tzinfo else clock.replace(tzinfo=UTC)


# Sentinel for the process-wide defaults: a one-off run at the current time, unless overridden.
DEFAULTS = Settings()

_chosen_defaults = DEFAULTS


def set_default_settings(settings: Settings) -> Settings:
    """Set the process-wide default settings and return the previous ones."""
    global _chosen_defaults
    previous, _chosen_defaults = _chosen_defaults, settings
    return previous


def in_effect(settings: Settings) -> Settings:
    """Return the effective settings, resolving ``DEFAULTS`` to the process-wide defaults."""
    return _chosen_defaults if settings is DEFAULTS else settings
