"""Column expressions for value cleaning, casts and coded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Track status codes: one character per condition seen during a lap.
TRACK_STATUS_CODES = {
    "1": "is_track_clear",
    "2": "is_yellow_flag",
    "3": "is_unknown_status_3",
    "4": "is_safety_car",
    "5": "is_red_flag",
    "6": "is_virtual_safety_car",
    "7": "is_virtual_safety_car_ending",
}
CLEAR = "1"
RED_FLAG = "5"


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    return F.when(~F.isnan(c), c)


def round_to_long(c: Column) -> Column:
    """Round half away from zero to a whole number; NaN and NULL give NULL."""
    return F.round(nan_to_null(c)).cast("long")


def digits_to_long(text: Column) -> Column:
    """A base-10 integer written only with ASCII digits, else NULL.

    '3.0', ' 3', '+3', 'R' and NULL give NULL; a number too large for a long
    gives NULL as well.
    """
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def status_has(status: Column, code: str) -> Column:
    """True when the status string holds the one-character code anywhere."""
    return F.instr(status, code) > 0


def final_status(status: Column) -> Column:
    """The status that holds at the end of the lap: the last character."""
    return F.right(status, F.lit(1))


def sanitize_event_name(name: Column) -> Column:
    """Replace every space and every slash with an underscore."""
    return F.translate(name, " /", "__")


def ntz_epoch_seconds(c: Column) -> Column:
    """Seconds since the epoch of a timestamp without zone, read as UTC.

    Built from calendar fields, so the session time zone plays no part.
    """
    return (
        F.unix_date(F.to_date(c)).cast("double") * 86400.0
        + F.hour(c) * 3600.0
        + F.minute(c) * 60.0
        + F.date_part(F.lit("SECOND"), c).cast("double")
    )


def utc_epoch_seconds(c: Column) -> Column:
    """Seconds since the epoch of a timestamp with zone."""
    return F.unix_micros(c).cast("double") / 1e6


def duration_seconds(c: Column) -> Column:
    """A day-time interval as fractional seconds (through a decimal, which
    keeps the microseconds an integer cast would drop)."""
    return c.cast("decimal(18,6)").cast("double")


def nanoseconds_to_seconds(c: Column) -> Column:
    """A duration stored as whole nanoseconds, as fractional seconds."""
    return c.cast("double") / F.lit(1e9)


def iso_timestamp(c: Column, with_zone: bool) -> Column:
    """ISO text of a timestamp, with six fraction digits and a 'Z'.

    A timestamp without zone is written as its wall-clock time, one with zone in
    UTC. Neither passes through the session's zone, where some hours do not exist.
    """
    if with_zone:
        seconds = (F.unix_micros(c).cast("decimal(20,0)") / 1000000).cast("decimal(18,6)")
        c = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    text = c.cast("string")
    return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"), F.lit("Z"))
