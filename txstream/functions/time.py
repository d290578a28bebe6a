"""Date and time expressions.

Every expression assumes the session zone is UTC (see ``configure_session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the three date spellings the job reads or writes:
# the producer's wire text, e.g. 2024-06-08T20:17:14.158994+0000,
WIRE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSZ"
# the readable text of a reindexed document, e.g. Sun Dec 31 23:59:59 UTC 2023,
READABLE_PATTERN = "EEE MMM dd HH:mm:ss zzz yyyy"
# and the ISO text of a reindexed document, e.g. 2023-12-31T23:59:59.
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"

# Latest instant accepted from epoch milliseconds: 9999-12-31T23:59:59.999Z.
MAX_EPOCH_MILLIS = 253402300799999

# A whole or decimal number, as JSON spells it.
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# ISO-8601: a date and time with an offset or Z, or a bare date.
_ISO_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?))?$"
)


def parse_event_time(raw: Column) -> Column:
    """Read a wire date, cut (not rounded) to the millisecond; null when unreadable.

    A number (or a text of digits) is epoch milliseconds. Any other text must be
    an ISO-8601 instant with an offset or ``Z``, or a bare date, which is midnight
    UTC; times without an offset and partial dates are unreadable.
    """
    trimmed = F.trim(raw)
    number = trimmed.rlike(_NUMBER_TEXT)
    millis = F.when(number, trimmed.try_cast("decimal(38,6)").try_cast("bigint"))
    from_millis = F.when(
        F.abs(millis) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )
    from_text = F.when(trimmed.rlike(_ISO_TEXT), F.date_trunc("millisecond", F.try_to_timestamp(trimmed)))
    return F.when(number, from_millis).otherwise(from_text)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01T00:00:00Z."""
    return F.unix_millis(ts.cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, cut rather than rounded."""
    return F.to_date(ts)


def wire_text(ts: Column) -> Column:
    """The producer's date text, always written with offset +0000."""
    return F.date_format(ts, WIRE_PATTERN)


def readable_text(ts: Column) -> Column:
    """Readable date text in UTC with English names, seconds cut."""
    return F.date_format(ts, READABLE_PATTERN)


def iso_utc_text(ts: Column) -> Column:
    """ISO date text in UTC to whole seconds."""
    return F.date_format(ts, ISO_PATTERN)


def arrival_order() -> Column:
    """Arrival order of messages: ascending offset, then partition.

    Used as the ordering value of ``min_by`` / ``max_by`` so that "first" and
    "last" are decided in one aggregation, with partial aggregation before the
    shuffle.
    """
    return F.struct(F.col("msg_offset"), F.col("topic_partition"))
