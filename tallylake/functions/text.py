"""Strict parsers for CSV lines and decimal numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Matches a quoted field with inner quotes doubled, or an unquoted field with no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def csv_fields(line: Column, width: int) -> Column:
    """Split a CSV line into exactly ``width`` untrimmed fields, or return null if malformed.

    Spark's built-in CSV parser tolerates unescaped quotes and can't distinguish an empty field
    from a missing one.
    """
    well_formed = line.rlike(
        rf"^(?:(?:{_CSV_FIELD}),){{{width - 1}}}(?:{_CSV_FIELD})\z"
    )
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD}),"))
    return when(well_formed, transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def plain_decimal(text: Column) -> Column:
    """Parse a decimal string, returning null if it is invalid.

    Accepts an optional minus sign, up to 14 integer digits and up to 4 decimal places.
    """
    return when(text.rlike(r"^-?[0-9]{1,14}(\.[0-9]{1,4})?\z"), text).cast(
        "decimal(18,4)"
    )
