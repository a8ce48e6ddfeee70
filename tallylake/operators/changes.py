"""Parse raw JSON messages into typed change records and select the latest record per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from tallylake.functions.times import EPOCH_DAYS_RANGE, EPOCH_MICROS_RANGE
from tallylake.operators.frames import expand_struct_once
from tallylake.sources.topics import DAY, INSTANT, TEXT, Topic

# Sort key for a topic's messages: source timestamp (nulls first), then offset, then partition.
VERSION = "_version"

_CDC_METADATA_FIELDS = {"__op": TEXT, "__deleted": TEXT, "__ts_ms": "bigint"}
_WIRE_TYPES = {DAY: "int", INSTANT: "bigint"}
_EPOCH_CONVERSIONS = {
    DAY: ("date_from_unix_date", *EPOCH_DAYS_RANGE),
    INSTANT: ("timestamp_micros", *EPOCH_MICROS_RANGE),
}

# One schema covers both flat and wrapped records, so a single parse handles either.
_PARSE_SQL = """
    from_json(raw_payload, 'struct<{schema}, payload: struct<{schema}>, _flawed: string>', map(
      'allowSingleQuotes', 'false',
      'allowNonNumericNumbers', 'false',
      'columnNameOfCorruptRecord', '_flawed'))
"""

# from_json marks both malformed JSON and type mismatches as corrupt. Only corrupt records are
# reparsed, without a schema, to distinguish the two.
_SHAPE_SQL = """
    CASE
      WHEN _parsed IS NULL OR _parsed._flawed IS NOT NULL
       AND startswith(schema_of_variant(try_parse_json(raw_payload)), 'OBJECT') IS NOT TRUE
        THEN 'UNREADABLE'
      WHEN _parsed.payload IS NULL THEN 'FLAT'
      ELSE 'WRAPPED'
    END
"""

_RECORD_SQL = "CASE shape WHEN 'FLAT' THEN struct({members}) WHEN 'WRAPPED' THEN _parsed.payload END"

# from_json also coerces objects, arrays and booleans to strings. For the few records with a value
# that looks coerced, _NON_STRING_FIELDS_SQL lists the fields that actually have those JSON types.
_LOOKS_LIKE_JSON_SQL = (
    "{text} LIKE '[%' OR {text} LIKE '{{%' OR {text} IN ('true', 'false')"
)
_NON_STRING_FIELDS_SQL = """
    IF({any_suspect},
       map_keys(map_filter(
         variant_get(try_parse_json(raw_payload),
                     IF(shape = 'WRAPPED', '$.payload', '$'), 'map<string, variant>'),
         (name, value) -> schema_of_variant(value) RLIKE '^(OBJECT|ARRAY|BOOLEAN)')),
       NULL)
"""


def decode(messages: DataFrame, topic: Topic, fields: Sequence[str] = ()) -> DataFrame:
    """Parse each message into typed columns, keeping all rows. Supports batch and streaming.

    The record is the JSON object in ``raw_payload``, or its ``payload`` field if that is an
    object. The ``shape`` column is FLAT or WRAPPED respectively, or UNREADABLE if parsing fails.
    Missing fields and type mismatches become null without affecting other fields. Also adds
    ``_version``, ``_is_deleted`` and, for CDC topics, ``_cdc_op`` and ``_cdc_ts_ms``.

    Args:
        messages: Bronze rows.
        topic: Topic definition providing the record schema.
        fields: Fields to parse; defaults to all. The parser skips the rest.
    """
    schema = {name: topic.fields[name] for name in fields or topic.fields}
    columns = {
        name: _cast_field_sql(name, dtype) for name, dtype in schema.items()
    } | _metadata(topic)
    columns_sql = ", ".join(f"{sql} AS `{name}`" for name, sql in columns.items())
    return _with_parsed_record(messages, schema, topic).select(
        *messages.columns, expand_struct_once(expr(f"struct(shape, {columns_sql})"))
    )


def _with_parsed_record(
    messages: DataFrame, fields: Mapping[str, str], topic: Topic
) -> DataFrame:
    """Add ``shape``, ``_record`` (in wire types) and ``_not_text`` (non-string field names)."""
    all_fields = {**fields, **(_CDC_METADATA_FIELDS if topic.is_change_stream else {})}
    schema = [
        f"`{name}`: {_WIRE_TYPES.get(dtype, dtype)}"
        for name, dtype in all_fields.items()
    ]
    string_cols = [
        f"_record.`{name}`" for name, dtype in fields.items() if dtype == TEXT
    ]
    json_checks = [_LOOKS_LIKE_JSON_SQL.format(text=column) for column in string_cols]
    column_exprs = {
        "_parsed": _PARSE_SQL.format(schema=", ".join(schema)),
        "shape": _SHAPE_SQL,
        "_record": _RECORD_SQL.format(
            members=", ".join(f"_parsed.`{name}`" for name in all_fields)
        ),
        "_not_text": _NON_STRING_FIELDS_SQL.format(
            any_suspect=" OR ".join(json_checks) or "false"
        ),
    }
    for name, sql in column_exprs.items():
        messages = messages.withColumn(name, expr(sql))
    return messages


def _cast_field_sql(name: str, dtype: str) -> str:
    value = f"_record.`{name}`"
    if dtype in _EPOCH_CONVERSIONS:
        convert, low, high = _EPOCH_CONVERSIONS[dtype]
        return f"IF({value} >= {low} AND {value} <= {high}, {convert}({value}), NULL)"
    return (
        f"IF(array_contains(_not_text, '{name}'), NULL, {value})"
        if dtype == TEXT
        else value
    )


def _metadata(topic: Topic) -> dict[str, str]:
    time_sql = (
        "_record.__ts_ms" if topic.is_change_stream else "unix_micros(kafka_timestamp)"
    )
    version = {VERSION: f"struct({time_sql} AS time, kafka_offset, kafka_partition)"}
    if not topic.is_change_stream:
        return {"_is_deleted": "IF(shape = 'UNREADABLE', NULL, false)", **version}
    is_deleted_sql = "_record.__op <=> 'd' OR _record.__deleted <=> 'true'"
    return {
        "_cdc_op": "IF(shape = 'UNREADABLE', NULL, coalesce(_record.__op, 'c'))",
        "_cdc_ts_ms": time_sql,
        "_is_deleted": f"IF(shape = 'UNREADABLE', NULL, {is_deleted_sql})",
        **version,
    }


def is_parseable() -> Column:
    """Return a condition that is true if the decoded message was a single valid JSON object."""
    return col("shape") != "UNREADABLE"


def newest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    version: Column | str = VERSION,
) -> DataFrame:
    """Return the key and the given columns from the highest-version row for each key.

    Partial aggregation runs before the shuffle, so a hot key with many versions shuffles only
    one row per input task.
    """
    latest = max_by(struct(*columns), version).alias("_newest")
    return rows.groupBy(*key).agg(latest).select(*key, "_newest.*")


def current_records(changes: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Return the latest change per non-null key, omitting keys whose latest change is a delete."""
    latest = newest_per_key(
        changes.filter(col(key).isNotNull()), [key], [*fields, "_is_deleted"]
    )
    return latest.filter("NOT _is_deleted").drop("_is_deleted")
