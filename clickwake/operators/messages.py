"""Decoding and validation of raw tracker messages, for batch and streaming DataFrames.

An event is a message whose payload is exactly one JSON object.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.functions.json_text import preserve_raw_json_values
from clickwake.functions.scalars import is_full_match
from clickwake.operators.hits import TYPED_FIELDS, parse_hits
from clickwake.operators.projection import with_columns_evaluated_once
from clickwake.schemas import MESSAGE_ID_COLUMNS, string_columns_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
_VALIDATION_COLUMNS = ("_seal", "_malformed")
_JSON_WHITESPACE = " \t\n\r"
_BLANK_PATTERN = f"[{_JSON_WHITESPACE}]*"
_EMPTY_OBJECT_PATTERN = rf"{_BLANK_PATTERN}\{{{_BLANK_PATTERN}\}}{_BLANK_PATTERN}"


def decode_messages(messages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``is_event`` and the given tracker fields, as string columns, to every message.

    JSON strings are unescaped, and other values keep their raw JSON text.
    Already decoded messages are returned unchanged, so any job can read either form.
    """
    if "is_event" in messages_df.columns:
        return messages_df
    payload = F.col("payload")
    parsed = F.col("_parsed")
    json_df = messages_df.withColumn(
        "_read",
        F.from_json(
            _append_sentinel_key(payload),
            string_columns_ddl([*fields, *_VALIDATION_COLUMNS]),
            _STRICT_JSON_OPTIONS,
        ),
    )
    decoded_df = with_columns_evaluated_once(
        json_df,
        {
            "_parsed": preserve_raw_json_values(
                "payload", "_read", fields, _VALIDATION_COLUMNS
            )
        },
    )
    is_fully_parsed = parsed["_malformed"].isNull() & (
        parsed["_seal"] == _seal(payload)
    )
    is_event = (
        is_fully_parsed | is_full_match(payload, _EMPTY_OBJECT_PATTERN)
    ).eqNullSafe(True)
    return (
        decoded_df.withColumn("is_event", is_event)
        .select(*messages_df.columns, "is_event", "_parsed.*")
        .drop(*_VALIDATION_COLUMNS)
    )


def parse_tracker_events(
    messages_df: DataFrame,
    *required: str,
    optional: Sequence[str] = (),
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return the events that have all required typed columns, parsed by :func:`parse_hits`.

    Only ``fields`` and the source fields of the requested typed columns are decoded.
    """
    decoded_df = decode_messages(
        messages_df, _resolve_source_fields((*required, *optional), fields)
    )
    return parse_hits(
        decoded_df.filter("is_event").drop("is_event"), *required, optional=optional
    )


def validate_messages(
    messages_df: DataFrame,
    *required: str,
    optional: Sequence[str] = (),
    fields: Sequence[str] = (),
) -> DataFrame:
    """Add the ``reason`` why :func:`parse_tracker_events` rejects a message, or null if it is valid.

    The first failed check wins: 'empty', 'not_object', then 'bad_FIELD' for each required column.
    """
    typed_columns = (*required, *optional)
    parsed_df = parse_hits(
        decode_messages(messages_df, _resolve_source_fields(typed_columns, fields)),
        optional=typed_columns,
    )
    payload = F.col("payload")
    reason = F.when(payload.isNull() | is_full_match(payload, _BLANK_PATTERN), "empty")
    reason = reason.when(~F.col("is_event"), "not_object")
    for name in required:
        reason = reason.when(F.col(name).isNull(), f"bad_{TYPED_FIELDS[name].field}")
    return parsed_df.withColumn("reason", reason)


def get_quarantined_messages(validated_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with the raw payload for later reprocessing."""
    return validated_df.filter("reason IS NOT NULL").select(
        *MESSAGE_ID_COLUMNS, "arrived_at", "reason", "payload"
    )


def _resolve_source_fields(
    typed_columns: Sequence[str], fields: Sequence[str]
) -> list[str]:
    return list(
        dict.fromkeys([*fields, *(TYPED_FIELDS[name].field for name in typed_columns)])
    )


def _append_sentinel_key(payload: Column) -> Column:
    """Insert the sentinel key ``_seal`` before the payload's closing brace; return null if it does not end in one.

    Spark's JSON parser stops after the first value and ignores trailing content, so it finds the sentinel
    only if the payload was a single object. The brace is removed at the byte level to avoid a string scan.
    """
    trimmed = F.when(payload.endswith("}"), payload).otherwise(
        F.rtrim(payload, F.lit(_JSON_WHITESPACE))
    )
    without_closing_brace = F.substring(
        trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1
    ).cast("string")
    return F.when(
        trimmed.endswith("}"),
        F.concat(
            without_closing_brace, F.lit(',"_seal":"'), _seal(payload), F.lit('"}')
        ),
    )


def _seal(payload: Column) -> Column:
    """Return the payload's hash as the sentinel value, since a payload cannot contain its own hash."""
    return F.xxhash64(payload).cast("string")
