"""Decoding and parsing of message bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cardwatch.schema import MESSAGE_FIELDS, MESSAGE_SCHEMA, MESSAGE_TEXT_SCHEMA

# An ISO-8601 text already carrying a zone: "Z", or a numeric offset behind a time of day.
_HAS_OFFSET = r"([Zz]|:[0-9.]+[+-][0-9]{2}(:?[0-9]{2})?)$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_NO_SECONDS = r"[Tt ][0-9]{1,2}:[0-9]{1,2}$"


def decode_body(body: Column | str = "body") -> Column:
    """Message body bytes as UTF-8 text; null stays null, empty stays empty."""
    c = F.col(body) if isinstance(body, str) else body
    return c.cast("string")


def _parse_whole(json_text: Column, schema: StructType) -> Column:
    """The text as one JSON object, or null if anything but white space follows it.

    Spark stops reading behind the first object.  Inside a larger object that
    goes on after it, left-over text breaks the JSON or hides the ``end``.
    """
    framed = StructType([StructField("message", schema), StructField("end", IntegerType())])
    parsed = F.from_json(F.concat(F.lit('{"message":'), json_text, F.lit(',"end":1}')), framed, {"mode": "PERMISSIVE"})
    # An array reads the text once for both fields.
    return F.get(F.transform(F.array(parsed), lambda p: F.when(p["end"] == 1, p["message"])), F.lit(0))


def parse_payload(json_text: Column) -> Column:
    """Parse JSON text against the ten-field schema.

    Permissive: a value of the wrong type nulls only that field, while a
    null, empty, malformed or non-object body yields a null struct, and so
    does text behind the object.  Key matching is case-sensitive and unknown
    keys are ignored.
    """
    return _parse_whole(json_text, MESSAGE_SCHEMA)


def parse_payload_text(json_text: Column) -> Column:
    """Parse the same ten keys keeping every value as raw text."""
    return _parse_whole(json_text, MESSAGE_TEXT_SCHEMA)


def payload_columns(struct: Column) -> list[Column]:
    """The parsed struct flattened to snake_case columns."""
    return [struct.getField(key).alias(name) for key, name in MESSAGE_FIELDS]


def event_time_from(raw: Column | str = "raw_timestamp") -> Column:
    """ISO-8601 text to a timestamp; a missing offset means UTC, a missing time midnight.

    Unparsable text gives null rather than an error, so one bad message
    never fails a batch.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    zone = (
        F.when(c.rlike(_HAS_OFFSET), "")
        .when(c.rlike(_DATE_ONLY), "T00:00:00Z")
        .when(c.rlike(_NO_SECONDS), ":00Z")
        .otherwise("Z")
    )
    return F.try_to_timestamp(F.concat(c, zone))
