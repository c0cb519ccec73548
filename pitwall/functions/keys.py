"""Key texts and 64-bit row ids.

Each id is a fingerprint of a key text whose parts are joined with '|'. The
three keys treat a NULL part differently, and that difference is part of
their meaning:

* lap key: year|event_id|DriverNumber|LapNumber. A NULL driver number is
  written as '', a NULL lap number makes the whole key NULL.
* result key: year|event_id|DriverNumber. A NULL driver number makes the key
  NULL.
* season driver-team key: year|driver_number|team_id with every NULL part
  written as '', so a NULL and an empty team id share one key.

A NULL key gives a NULL id. Such rows never match in a merge, so they are
inserted again by every load, and staging drops them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = "|"


def _text(c: Column) -> Column:
    return c.cast("string")


def lap_key_text(year: Column, event_id: Column, driver_number: Column, lap_number: Column) -> Column:
    """Lap key text; ``lap_number`` must already be a whole number (long)."""
    return F.concat(
        _text(year), F.lit(SEP), _text(event_id), F.lit(SEP),
        F.coalesce(driver_number, F.lit("")), F.lit(SEP), _text(lap_number),
    )


def result_key_text(year: Column, event_id: Column, driver_number: Column) -> Column:
    return F.concat(_text(year), F.lit(SEP), _text(event_id), F.lit(SEP), driver_number)


def team_key_text(year: Column, driver_number: Column, team_id: Column) -> Column:
    return F.concat(
        F.coalesce(_text(year), F.lit("")), F.lit(SEP),
        F.coalesce(driver_number, F.lit("")), F.lit(SEP),
        F.coalesce(team_id, F.lit("")),
    )


def fingerprint64(text: Column) -> Column:
    """Deterministic 64-bit id of a text; NULL text gives a NULL id.

    The id is the first 16 hex digits of the text's MD5, read as a signed
    number, which any SQL engine with ``md5`` reproduces, so ids stay the same
    across engines, sessions and runs.
    """
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("long")


def lap_key_present() -> Column:
    """True when a landed lap row has a key: year, race and lap number set."""
    return F.col("year").isNotNull() & F.col("event_id").isNotNull() & F.col("LapNumber").isNotNull()


def result_key_present() -> Column:
    """True when a landed result row has a key: year, race and car number set."""
    return F.col("year").isNotNull() & F.col("event_id").isNotNull() & F.col("DriverNumber").isNotNull()


def with_lap_id(conformed):
    """Add ``lap_id``, the fingerprint of the lap key text (NULL without a key)."""
    text = lap_key_text(F.col("year"), F.col("event_id"), F.col("DriverNumber"), F.col("LapNumber"))
    return conformed.withColumn("lap_id", fingerprint64(text))


def with_result_id(conformed):
    """Add ``result_id``, the fingerprint of the result key text."""
    text = result_key_text(F.col("year"), F.col("event_id"), F.col("DriverNumber"))
    return conformed.withColumn("result_id", fingerprint64(text))
