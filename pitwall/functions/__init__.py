"""Built-in column expressions: keys, ids, casts and coded values."""

from pitwall.functions.keys import (
    fingerprint64,
    lap_key_text,
    result_key_text,
    team_key_text,
)
from pitwall.functions.values import (
    TRACK_STATUS_CODES,
    digits_to_long,
    duration_seconds,
    final_status,
    iso_timestamp,
    nan_to_null,
    nanoseconds_to_seconds,
    ntz_epoch_seconds,
    round_to_long,
    sanitize_event_name,
    status_has,
    utc_epoch_seconds,
)

__all__ = [
    "TRACK_STATUS_CODES",
    "digits_to_long",
    "duration_seconds",
    "final_status",
    "fingerprint64",
    "iso_timestamp",
    "lap_key_text",
    "nan_to_null",
    "nanoseconds_to_seconds",
    "ntz_epoch_seconds",
    "result_key_text",
    "round_to_long",
    "sanitize_event_name",
    "status_has",
    "team_key_text",
    "utc_epoch_seconds",
]
