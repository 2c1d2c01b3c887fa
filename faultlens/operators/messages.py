"""Serialize and parse JSON log messages. Supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.json_objects import (
    as_int,
    is_absent,
    with_exact_number,
    with_json_object,
)

EVENT_COLUMNS = ("event_time", "user_id", "event_type", "status_code", "error_message")

# Schema of a log message's JSON payload.
PAYLOAD_SCHEMA = "timestamp string, user_id string, event_type string, status_code int, error_message string"

# Write explicit nulls, and UTC timestamps with microsecond precision and no zone suffix.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Parse status_code as a variant so that a type mismatch does not affect the other fields.
_LENIENT_SCHEMA = PAYLOAD_SCHEMA.replace("status_code int", "status_code variant")
_STRING_FIELDS_SCHEMA = PAYLOAD_SCHEMA.replace("status_code int, ", "")

_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO-8601 datetime, assuming UTC if it has no offset. Return null if it is invalid.

    A plain cast would also accept a bare year or date, and would apply the session time zone.
    """
    normalized = (
        F.when(
            text.rlike(rf"\A{_MINUTE_PATTERN}{_SECOND_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_MINUTE_PATTERN}{_SECOND_PATTERN}{_ZONE_PATTERN}\z"), text
        )
        .when(text.rlike(rf"\A{_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"\A{_MINUTE_PATTERN}{_ZONE_PATTERN}\z"),
            F.regexp_replace(text, _MINUTE_PATTERN, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the five event columns and validate it. No rows are dropped.

    ``reason`` is the first validation failure, or null: ``empty``, ``malformed``,
    ``bad_status``, ``no_time`` or ``bad_time``. ``is_corrupt`` is true for the first three.
    """
    json_text = F.col("payload").cast("string")
    full_event = F.col("_whole")
    event = F.col("_event")
    parsed = with_json_object(
        messages, "_whole", F.try_validate_utf8(json_text), _LENIENT_SCHEMA
    )
    # Some valid JSON, such as an object with duplicate keys, cannot be parsed as a variant.
    # Retry rejected payloads without the status_code field.
    rejected_json = F.when(full_event.isNull(), F.try_validate_utf8(json_text))
    parsed = with_json_object(parsed, "_event", rejected_json, _STRING_FIELDS_SCHEMA)
    typed = parsed.withColumn(
        "_event", F.coalesce(full_event.dropFields("status_code"), event)
    ).withColumns(
        {
            "event_time": parse_event_time(event.timestamp),
            "user_id": with_exact_number(event.user_id, "user_id", json_text),
            "event_type": with_exact_number(event.event_type, "event_type", json_text),
            "status_code": as_int(full_event.status_code),
            "error_message": with_exact_number(
                event.error_message, "error_message", json_text
            ),
        }
    )
    is_corrupt = full_event.isNull() | (
        F.col("status_code").isNull() & ~is_absent(full_event.status_code)
    )
    reason = (
        F.when(payload_bytes() == 0, "empty")
        .when(event.isNull(), "malformed")
        .when(is_corrupt, "bad_status")
        .when(event.timestamp.isNull(), "no_time")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return typed.withColumns({"is_corrupt": is_corrupt, "reason": reason}).drop(
        "_whole", "_event"
    )


def payload_bytes() -> Column:
    return F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint")


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event's five fields to a single-line JSON ``payload``."""
    event_struct = F.struct(F.col("event_time").alias("timestamp"), *EVENT_COLUMNS[1:])
    return events.select(
        F.to_json(event_struct, JSON_WRITE_OPTIONS).cast("binary").alias("payload")
    )
