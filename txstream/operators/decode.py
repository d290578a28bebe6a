"""Decode sales-topic messages into typed transaction rows.

Every message is classified in a single projection that stays inside
whole-stage code generation: the body is checked for UTF-8, parsed once for its
keys and once into raw text fields, and each field is validated before it is
typed. A message is

* skipped when its body is the JSON literal ``null``;
* rejected with the first reason that applies, in this order:
  ``malformed`` (null, empty, not UTF-8, not JSON or not an object),
  ``unknown_field`` (a field other than the twelve),
  ``missing_required`` (transactionId, transactionDate or productCategory
  missing or null), ``bad_value`` (a number or date that cannot be read, or a
  totalAmount that is not finite or reaches 10^14), ``too_long`` (a text over
  255 characters);
* accepted otherwise. Missing or null numbers become 0, numeric texts count as
  numbers, the quantity is cut toward zero, dates are cut to the millisecond.

Repeated ids and repeated deliveries are all kept; later operators decide what
to do with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txstream.functions.time import parse_event_time
from txstream.schema import (
    DECODED_COLUMNS,
    MAX_ABS_AMOUNT,
    MAX_TEXT_LENGTH,
    REJECT_COLUMNS,
    REQUIRED_WIRE,
    SALES_TOPIC,
    WIRE_FIELDS,
    WIRE_NAMES,
)

MESSAGE_COLUMNS = ["topic_name", "topic_partition", "msg_offset", "msg_time", "msg_key", "msg_value"]

# Every wire field read as raw text: strings lose their quotes, numbers keep
# their spelling, so each value can be validated before it is typed.
_MALFORMED = "_malformed"
_RAW_SCHEMA = StructType([StructField(name, StringType(), True) for name in [*WIRE_NAMES, _MALFORMED]])
_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": _MALFORMED}

_NULL_BODY = r"^[ \t\r\n]*null[ \t\r\n]*$"


def _raw(name: str) -> Column:
    return F.col("_raw").getField(name)


def classify_messages(messages: DataFrame, topic: str | None = SALES_TOPIC) -> DataFrame:
    """All messages of ``topic`` with typed fields, ``skipped`` and ``reject_reason``.

    ``reject_reason`` is null for accepted and skipped messages. The message
    columns are kept, so callers can still group by key and body or use the
    message time.
    """
    if topic is not None:
        messages = messages.filter(F.col("topic_name") == F.lit(topic))
    body = F.col("msg_value").cast("string")
    staged = messages.select(
        *MESSAGE_COLUMNS,
        (F.col("msg_value").isNotNull() & F.expr("is_valid_utf8(cast(msg_value as string))")).alias(
            "_valid"
        ),
        body.alias("_body"),
    )
    # The body is parsed once per message, inside a generator: the optimizer
    # cannot push the accept/reject filters below a generator, so they read the
    # parsed fields instead of copying (and re-running) the JSON parse.
    parsed = staged.select(
        *MESSAGE_COLUMNS,
        F.inline(
            F.array(
                F.struct(
                    (F.col("_valid") & F.col("_body").rlike(_NULL_BODY)).alias("skipped"),
                    F.when(F.col("_valid"), F.json_object_keys("_body")).alias("_keys"),
                    F.when(F.col("_valid"), F.from_json("_body", _RAW_SCHEMA, _STRICT)).alias("_raw"),
                )
            )
        ),
    )

    typed = {}
    bad = []
    too_long = []
    for wire, column, kind in WIRE_FIELDS:
        raw = _raw(wire)
        if kind == "text":
            typed[column] = raw
            too_long.append(F.coalesce(F.char_length(raw) > MAX_TEXT_LENGTH, F.lit(False)))
        elif kind == "date":
            value = parse_event_time(raw)
            typed[column] = value
            bad.append(raw.isNotNull() & value.isNull())
        elif kind == "double":
            value = raw.try_cast("double")
            typed[column] = F.coalesce(value, F.lit(0.0))
            unreadable = raw.isNotNull() & value.isNull()
            if wire == "totalAmount":
                unreadable = unreadable | (
                    value.isNotNull() & (F.isnan(value) | (F.abs(value) >= F.lit(MAX_ABS_AMOUNT)))
                )
            bad.append(unreadable)
        else:  # int: read through double, cut toward zero
            value = raw.try_cast("double").try_cast("int")
            typed[column] = F.coalesce(value, F.lit(0))
            bad.append(raw.isNotNull() & value.isNull())

    allowed = F.array(*[F.lit(n) for n in WIRE_NAMES])
    malformed = F.col("_keys").isNull() | _raw(_MALFORMED).isNotNull()
    unknown = F.size(F.array_except(F.col("_keys"), allowed)) > 0
    missing = F.lit(False)
    for wire in REQUIRED_WIRE:
        missing = missing | _raw(wire).isNull()
    any_bad = F.lit(False)
    for b in bad:
        any_bad = any_bad | b
    any_long = F.lit(False)
    for t in too_long:
        any_long = any_long | t

    reason = (
        F.when(F.col("skipped"), F.lit(None).cast("string"))
        .when(malformed, F.lit("malformed"))
        .when(unknown, F.lit("unknown_field"))
        .when(missing, F.lit("missing_required"))
        .when(any_bad, F.lit("bad_value"))
        .when(any_long, F.lit("too_long"))
    )
    return parsed.select(
        *MESSAGE_COLUMNS,
        *[typed[c].alias(c) for _, c, _ in WIRE_FIELDS],
        "skipped",
        reason.alias("reject_reason"),
    )


def accepted_rows(classified: DataFrame, keep_message_columns: bool = False) -> DataFrame:
    """Accepted messages of a classified frame as typed transaction rows."""
    rows = classified.filter(~F.col("skipped") & F.col("reject_reason").isNull())
    if keep_message_columns:
        return rows.drop("skipped", "reject_reason")
    return rows.select(*DECODED_COLUMNS)


def rejected_rows(classified: DataFrame, keep_message_columns: bool = False) -> DataFrame:
    """Rejected messages of a classified frame, one reason each, body unchanged."""
    rows = classified.filter(F.col("reject_reason").isNotNull())
    if keep_message_columns:
        return rows.select(*MESSAGE_COLUMNS, "reject_reason")
    return rows.select(*REJECT_COLUMNS)


def decode_transactions(
    messages: DataFrame,
    topic: str | None = SALES_TOPIC,
    on_error: str = "drop",
    keep_message_columns: bool = False,
) -> DataFrame:
    """Typed transaction rows of the accepted messages of ``topic``.

    ``on_error="drop"`` leaves rejected messages out (read them with
    :func:`decode_rejects`); ``on_error="fail"`` makes the job fail on the first
    rejected message, as a strict consumer would.
    """
    classified = classify_messages(messages, topic)
    if on_error == "fail":
        classified = classified.withColumn(
            "reject_reason",
            F.when(
                F.col("reject_reason").isNotNull(),
                F.raise_error(
                    F.concat(
                        F.lit("rejected message at partition "),
                        F.col("topic_partition").cast("string"),
                        F.lit(" offset "),
                        F.col("msg_offset").cast("string"),
                        F.lit(": "),
                        F.col("reject_reason"),
                    )
                ).cast("string"),
            ),
        )
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return accepted_rows(classified, keep_message_columns)


def decode_rejects(messages: DataFrame, topic: str | None = SALES_TOPIC) -> DataFrame:
    """Rejected messages of ``topic`` with their reason (the quarantine)."""
    return rejected_rows(classify_messages(messages, topic))
