"""Column expressions: time arithmetic on epoch milliseconds and JSON codecs."""

from clickpulse.functions.json_codec import (
    behavior_text,
    coerce_long,
    event_json,
    has_key,
    parse_payload,
)
from clickpulse.functions.times import (
    event_time,
    format_report_time,
    month_of,
    seconds_to_millis,
    year_of,
)

__all__ = [
    "behavior_text",
    "coerce_long",
    "event_json",
    "event_time",
    "format_report_time",
    "has_key",
    "month_of",
    "parse_payload",
    "year_of",
]
