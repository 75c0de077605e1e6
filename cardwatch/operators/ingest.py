"""Messages to bronze: decode, parse, flatten, derive event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.parsing import (
    decode_body,
    event_time_from,
    parse_payload,
    parse_payload_text,
    payload_columns,
)
from cardwatch.schema import BRONZE_COLUMNS, MESSAGE_FIELDS


# A number with optional sign, fraction and exponent, and spaces around it.
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def decode_messages(messages: DataFrame, body: str = "body") -> DataFrame:
    """Keep only the payload, decoded to UTF-8 text as column ``json``."""
    return messages.select(decode_body(body).alias("json"))


def parse_messages(messages: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each message into the ten transaction fields plus ``event_time``.

    One row per message; nothing is validated or deduplicated.  ``keep``
    names message columns (such as ``sequence_number``) to carry in front.
    Works on batch and streaming frames alike and keeps no state.
    """
    # A generator keeps later filters from being pushed below the parse and repeating it.
    fields = F.transform(F.array(parse_payload(decode_body(body))), lambda p: F.struct(*payload_columns(p)))
    return messages.select(*[F.col(c) for c in keep], F.inline(fields)).withColumn(
        "event_time", event_time_from("raw_timestamp")
    ).select(*keep, *BRONZE_COLUMNS)


def with_parse_audit(messages: DataFrame, body: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with the typed parse ``_p``, the raw-text parse ``_t`` and ``body_text``.

    The body is decoded and parsed once per schema; audits derive their
    predicates from these two structs instead of re-parsing per field.
    """
    text = decode_body(body)
    return messages.select(
        *[F.col(c) for c in keep],
        F.inline(
            F.transform(
                F.array(text),
                lambda t: F.struct(t.alias("body_text"), parse_payload(t).alias("_p"), parse_payload_text(t).alias("_t")),
            )
        ),
    )


def parse_quoted_amounts(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The messages whose amount came as text that is a decimal number, parsed with that number."""
    amount = F.when(F.col("_t.amount").rlike(_DECIMAL_TEXT), F.btrim("_t.amount").try_cast("double"))
    audit = with_parse_audit(messages, keep=keep).where(F.col("_p.amount").isNull())
    fields = [c for c, (_, name) in zip(payload_columns(F.col("_p")), MESSAGE_FIELDS, strict=True) if name != "amount"]
    return (
        audit.select(*keep, *fields, amount.alias("amount"))
        .where(F.col("amount").isNotNull())
        .withColumn("event_time", event_time_from("raw_timestamp"))
        .select(*keep, *BRONZE_COLUMNS)
    )


def all_fields_null(struct_col: str = "_p") -> F.Column:
    """True when every one of the ten parsed fields is null."""
    out = F.lit(True)
    for key, _ in MESSAGE_FIELDS:
        out = out & F.col(struct_col).getField(key).isNull()
    return out


def mismatched_fields(typed: str = "_p", text: str = "_t") -> F.Column:
    """Keys, in schema order, present with a value that the typed parse lost."""
    flags = [
        F.when(
            F.col(text).getField(key).isNotNull() & F.col(typed).getField(key).isNull(), F.lit(key)
        )
        for key, _ in MESSAGE_FIELDS
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
