"""Reading landed files with the fixed raw schemas."""

import os

import pytest

from pitwall import sql
from pitwall.sources import landing
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,name", [
    (landing.read_landed_laps, "landed_laps"),
    (landing.read_landed_results, "landed_results"),
])
def test_read_landed_matches_sql(spark, data_root, where, job, name):
    root = os.path.join(data_root, where)
    df = job(spark, root)
    con = duck(root)
    assert df.columns == [d[0] for d in con.execute(sql.statement(name)).description]
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql.statement(name)))


def test_extra_columns_are_ignored(spark, tmp_path):
    # A made-up landed file with an extra column and a missing one.
    path = str(tmp_path / "laps")
    spark.createDataFrame([(2023, 1, "44", 3.0, "x")], "year long, event_id long, DriverNumber string, "
                          "LapNumber double, Extra string").write.parquet(path)
    row = landing.conform_laps(landing.scan_lap_files(spark, path)).first()
    assert row.LapNumber == 3 and row.LapTime is None and "Extra" not in row.asDict()


def test_normalize_temporal(spark):
    import datetime as dt
    # A made-up landed frame with a duration, a naive and a zoned timestamp, and
    # a duration written as nanoseconds.
    df = spark.createDataFrame(
        [(dt.timedelta(minutes=1, seconds=32, microseconds=345000), dt.datetime(2023, 3, 5, 14, 2, 3, 123456),
          dt.datetime(2023, 3, 5, 14, 2, 3, 123456, tzinfo=dt.timezone.utc), 92345000000, 7)],
        "LapTime interval day to second, LapStartDate timestamp_ntz, Stamp timestamp, PitTime long, Lap long")
    row = landing.normalize_temporal(df, nanosecond_columns=("PitTime",)).first()
    assert row.LapTime == 92.345
    assert row.LapStartDate == "2023-03-05T14:02:03.123456Z"
    assert row.Stamp == "2023-03-05T14:02:03.123456Z"
    assert row.PitTime == 92.345 and row.Lap == 7


def test_attach_event_name(spark):
    # Made-up calendar and results.
    cal = spark.createDataFrame(
        [(2023, 0, "Winter Test", "testing"), (2023, 1, "North Grand Prix", "conventional"),
         (2023, 2, "East/West Grand Prix", None)],
        "year long, RoundNumber long, EventName string, EventFormat string")
    res = spark.createDataFrame([(2023, 1, "44"), (2023, 2, "18"), (2023, 0, "7"), (2023, 9, "2")],
                                "year long, event_id long, DriverNumber string")
    got = {(r.event_id, r.event_name) for r in landing.attach_event_name(res, cal).collect()}
    assert got == {(1, "North_Grand_Prix"), (2, "East_West_Grand_Prix"), (0, None), (9, None)}
