"""Single pit stops: hand-worked races, and the SQL statements on the landed test tables."""

import os

import pytest

from pitwall import sql
from pitwall.plans import stops
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

LAP = ("year long, event_id_within_year long, driver_number string, lap_number long, pit_in_time_seconds double, "
       "pit_out_time_seconds double, track_status_concat string, lap_time_seconds double, lap_end_position long, "
       "total_session_time_seconds double, compound string")
CALENDAR = "year long, RoundNumber long, Country string, Location string"


def _lap(car, number, pit_in=None, pit_out=None, status="1", time=90.0, place=None, clock=None, compound="SOFT"):
    return (2023, 1, car, number, pit_in, pit_out, status, time, place, clock, compound)


def _undercut(status="1"):
    return [
        _lap("7", 9, place=2, clock=902.0), _lap("7", 10, pit_in=990.0, status=status),
        _lap("7", 11, pit_out=1015.0, compound="HARD"), _lap("7", 12, place=1, clock=1220.0),
        _lap("8", 9, place=1, clock=900.0), _lap("8", 10), _lap("8", 11, pit_in=1080.0),
        _lap("8", 12, pit_out=1106.0, place=2, clock=1223.0),
    ]


def test_undercut_counts_places_and_time(spark):
    laps = spark.createDataFrame(_undercut() + _undercut()[:2] + [_lap(None, 10, pit_in=1.0)], LAP)
    cal = spark.createDataFrame([(2023, 1, " Italy", "Monza "), (2023, 2, "Spain", None)], CALENDAR)
    assert rows_of_spark(stops.undercut_gain_of(laps, cal)) == rows_of_spark(
        spark.createDataFrame([(2023, 1, "7", 10, "8", "Italy", "Monza", "HARD", 2, 5.0)],
                              "a long, b long, c string, d long, e string, f string, g string, h string, i long, j double"))


def test_undercut_needs_a_stop_outside_red_flags_and_both_laps(spark):
    cal = spark.createDataFrame([], CALENDAR)
    assert stops.undercut_gain_of(spark.createDataFrame(_undercut(status="15"), LAP), cal).isEmpty()
    cut = [lap for lap in _undercut() if lap[2:4] != ("7", 12)]
    row = stops.undercut_gain_of(spark.createDataFrame(cut, LAP), cal).first()
    assert (row.country, row.places_gained, row.gap_gained_seconds) == (None, None, None)


def test_safety_car_stop_beside_a_green_one(spark):
    laps = {(car, n): _lap(car, n, time=120.0 if n in (8, 9) else 90.0, status="14" if n == 8 else "1")
            for car in ("1", "2", "3") for n in range(1, 11)}
    laps["1", 5] = _lap("1", 5, pit_in=400.0, time=100.0)
    laps["1", 6] = _lap("1", 6, pit_out=425.0, time=110.0)
    laps["2", 8] = _lap("2", 8, pit_in=800.0, time=130.0, status="14")
    laps["2", 9] = _lap("2", 9, pit_out=825.0, time=130.0)
    found = stops.safety_car_stop_savings_of(spark.createDataFrame(list(laps.values()), LAP)).collect()
    assert [tuple(r) for r in found] == [(2023, 1, "safety_car", 1, 20.0, 1, 30.0, 10.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [stops.undercut_gain, stops.safety_car_stop_savings], ids=lambda job: job.__name__)
def test_stops_match_sql(spark, data_root, folder, job):
    landing = os.path.join(data_root, folder)
    df, statement = job(spark, landing), sql.statement(job.__name__)
    assert df.columns == [d[0] for d in duck(landing).execute(statement).description]
    expected = rows_of_duck(duck(landing), statement)
    assert expected or folder == "odd"
    assert_same_rows(rows_of_spark(df), expected)


def test_stop_savings_read_and_sort_the_laps_once(spark, small_dir):
    plan = stops.safety_car_stop_savings(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert plan.count("+- Sort [") == 1
