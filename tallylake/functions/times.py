"""UTC date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_format,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    lpad,
    months_between,
    pmod,
    sequence,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    transform,
    translate,
    trunc,
    try_to_date,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400

# Supported range for dates and timestamps: years 1 to 9999.
EPOCH_DAYS_RANGE = (-719_162, 2_932_896)
EPOCH_MICROS_RANGE = (-62_135_596_800_000_000, 253_402_300_799_999_999)

_ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?\z"


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def format_utc_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    datetime_text = timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")
    fraction = pmod(unix_micros(instant), lit(MICROS_PER_SECOND)).cast("string")
    return concat(datetime_text, lit("."), lpad(fraction, 6, "0"))


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, without a time zone suffix."""
    return translate(format_utc_timestamp(instant), " ", "T")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside years 1 to 9999."""
    min_millis, max_millis = (limit // 1000 for limit in EPOCH_MICROS_RANGE)
    return timestamp_millis(when(millis.between(min_millis, max_millis), millis))


def within_utc_days(
    instant: str, start_date: date | None, end_date: date | None
) -> Column:
    """Build an inclusive UTC date range filter that supports Parquet predicate pushdown."""
    in_range = lit(True)
    if start_date:
        in_range &= col(instant) >= datetime.combine(start_date, time(), UTC)
    if end_date:
        in_range &= col(instant) < datetime.combine(
            end_date + timedelta(days=1), time(), UTC
        )
    return in_range


def month_key(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def month_starts(start_date: Column, end_date: Column) -> Column:
    """Return the first day of each month from ``start_date`` to a later ``end_date``, inclusive."""
    start_month = trunc(start_date, "month")
    max_offset = months_between(trunc(end_date, "month"), start_month).cast("int")
    return transform(
        sequence(lit(0), max_offset), lambda offset: add_months(start_month, offset)
    )


def start_of_day_epoch_millis(day: Column) -> Column:
    """Return a date's UTC midnight in epoch milliseconds, the unit of CDC source timestamps."""
    return unix_date(day).cast("bigint") * (SECONDS_PER_DAY * 1000)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def parse_date(text: Column, pattern: str) -> Column:
    """Strictly parse a date using a pattern of ``yyyy``, ``MM`` and ``dd``, or return null."""
    regex = pattern.replace("dd", "[0-9]{2}").replace("MM", "[0-9]{2}")
    regex = regex.replace("yyyy", "(?!0000)[0-9]{4}")
    return when(text.rlike(rf"^{regex}\z"), try_to_date(text, pattern))


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp without a time zone as UTC, returning null if it is invalid."""
    timestamp_ntz = when(text.rlike(_ISO_TIME), text).try_cast("timestamp_ntz")
    return concat(timestamp_ntz.cast("string"), lit("Z")).try_cast("timestamp")
