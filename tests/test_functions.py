"""Column functions: key texts, ids, rounding and coded values."""

import datetime as dt

import hashlib

import pytest
from pyspark.sql import functions as F

from pitwall.functions import (
    digits_to_long,
    final_status,
    fingerprint64,
    lap_key_text,
    ntz_epoch_seconds,
    result_key_text,
    round_to_long,
    sanitize_event_name,
    status_has,
    team_key_text,
)


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


def test_key_texts_keep_null_rules(spark):
    schema = "year long, event_id long, dn string, lap long, team string"
    lap = lap_key_text(F.col("year"), F.col("event_id"), F.col("dn"), F.col("lap"))
    res = result_key_text(F.col("year"), F.col("event_id"), F.col("dn"))
    team = team_key_text(F.col("year"), F.col("dn"), F.col("team"))
    assert _one(spark, lap, schema, (2023, 1, "44", 3, None)) == "2023|1|44|3"
    assert _one(spark, lap, schema, (2023, 1, None, 3, None)) == "2023|1||3"
    assert _one(spark, lap, schema, (2023, 1, "44", None, None)) is None
    assert _one(spark, res, schema, (2023, 1, None, 3, None)) is None
    assert _one(spark, team, schema, (2023, None, None, None, None)) == "2023||"


def test_fingerprint_is_deterministic_and_null_safe(spark):
    schema = "t string"
    a = _one(spark, fingerprint64(F.col("t")), schema, ("2023|1|44|3",))
    assert a == _one(spark, fingerprint64(F.col("t")), schema, ("2023|1|44|3",))
    assert a != _one(spark, fingerprint64(F.col("t")), schema, ("2023|1|44|4",))
    assert _one(spark, fingerprint64(F.col("t")), schema, (None,)) is None


def test_ids_use_all_64_bits(spark):
    signs = set()
    for text in ("2023|1|44|3", "a", "b", "c", "d", "e"):
        expected = int.from_bytes(hashlib.md5(text.encode()).digest()[:8], "big", signed=True)
        assert _one(spark, fingerprint64(F.col("t")), "t string", (text,)) == expected
        signs.add(expected < 0)
    assert signs == {True, False}


@pytest.mark.parametrize("value,expected", [
    (2.5, 3), (-2.5, -3), (2.4, 2), (12.0, 12), (float("nan"), None), (None, None)])
def test_round_half_away_from_zero(spark, value, expected):
    assert _one(spark, round_to_long(F.col("x")), "x double", (value,)) == expected


@pytest.mark.parametrize("text,expected", [
    ("3", 3), ("03", 3), ("3.0", None), (" 3", None), ("+3", None), ("R", None), (None, None),
    ("3\n", None), ("99999999999999999999", None)])
def test_digits_to_long(spark, text, expected):
    assert _one(spark, digits_to_long(F.col("x")), "x string", (text,)) == expected


def test_coded_values(spark):
    schema = "s string"
    assert _one(spark, final_status(F.col("s")), schema, ("15",)) == "5"
    assert _one(spark, final_status(F.col("s")), schema, ("",)) == ""
    assert _one(spark, status_has(F.col("s"), "4"), schema, ("41",)) is True
    assert _one(spark, status_has(F.col("s"), "4"), schema, (None,)) is None
    assert _one(spark, sanitize_event_name(F.col("s")), schema, ("East/West Grand Prix",)) == \
        "East_West_Grand_Prix"


def test_ntz_epoch_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 3, 5, 0, 0),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        v = df.select(ntz_epoch_seconds(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert v == dt.datetime(2023, 3, 5, tzinfo=dt.timezone.utc).timestamp()
