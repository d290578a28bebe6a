"""Column expressions shared by the operators; all run inside the JVM."""

from txstream.functions.time import (
    arrival_order,
    epoch_millis,
    iso_utc_text,
    parse_event_time,
    readable_text,
    utc_date,
    wire_text,
)

__all__ = [
    "arrival_order",
    "epoch_millis",
    "iso_utc_text",
    "parse_event_time",
    "readable_text",
    "utc_date",
    "wire_text",
]
