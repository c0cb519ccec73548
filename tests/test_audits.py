"""Landing audits against their SQL statements on the landed test tables."""

import datetime as dt
import os

import pytest

from pitwall import sql
from pitwall.plans import audits as a
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (a.race_events, "race_events"),
    (a.lap_keys, "lap_keys"),
    (a.late_corrections, "late_corrections"),
    (a.result_corrections, "result_corrections"),
    (a.partial_race_loads, "partial_race_loads"),
    (a.missing_calendar_races, "missing_calendar_races"),
    (a.late_landed_races, "late_landed_races"),
    (a.duplicate_landed_rows, "duplicate_landed_rows"),
    (a.duplicate_keys, "duplicate_keys"),
    (a.team_name_conflicts, "team_name_conflicts"),
    (a.driver_team_changes, "driver_team_changes"),
    (a.landing_batch_audit, "landing_batch_audit"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,name", CASES, ids=[n for _, n in CASES])
def test_audit_matches_sql(spark, landing, job, name):
    df = job(spark, landing)
    con = duck(landing)
    assert df.columns == [d[0] for d in con.execute(sql.statement(name)).description]
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql.statement(name)))


def test_audits_find_something(spark, mid_dir):
    """The test tables carry corrections, repeats and late races; the audits
    must report them, not only agree with SQL on empty results."""
    assert a.late_corrections(spark, mid_dir).count() > 0
    assert a.result_corrections(spark, mid_dir).count() > 0
    assert a.duplicate_landed_rows(spark, mid_dir).count() > 0
    assert a.team_name_conflicts(spark, mid_dir).count() > 0


def _day(n):
    return dt.datetime(2023, 3, n)


# Made-up landings of a short season, with the rows worked out by hand.
CALENDAR = [(2023, 0, "Test", "testing", _day(1)), (2023, 1, "North", None, _day(5)), (2023, 2, "South", "sprint", _day(6)),
            (2023, 3, "East", "conventional", _day(7))]
LAPS = [  # event, car, lap, landed on day, lap time, deleted
    (1, "44", 1, 6, 90.0, False), (1, "44", 1, 6, 90.0, False), (1, "44", 2, 6, 91.0, None), (1, "44", None, 6, 92.0, None),
    (1, "44", 1, 8, 90.0, True), (1, "44", 2, 8, 91.0, None), (1, "44", 3, 8, 93.0, None), (1, "44", 1, 9, 90.0, True),
    (2, "44", 1, 20, 80.0, None)]


@pytest.fixture(scope="module")
def season(spark):
    cal = spark.createDataFrame(CALENDAR, "year long, RoundNumber long, EventName string, EventFormat string, EventDate timestamp_ntz")
    laps = spark.createDataFrame([(2023, e, c, n, _day(d), t, x) for e, c, n, d, t, x in LAPS],
                                 "year long, event_id long, DriverNumber string, LapNumber long, landed_at timestamp, "
                                 "LapTime double, Deleted boolean")
    return cal, laps, laps.where("false").select("year", "event_id", "landed_at")


def test_races_that_landed_late_or_never(season):
    cal, laps, results = season
    late = a.late_landed_races_of(cal, laps, results).collect()
    assert [(r.event_id, r.first_landed_at, r.days_late) for r in late] == [(2, _day(20), 14.0)]
    assert [(r.event_id, r.event_name) for r in a.missing_calendar_races_of(cal, laps, results).collect()] == [(3, "East")]


def test_corrections_of_a_lap(season):
    found = sorted(tuple(r) for r in a.late_corrections_of(season[1]).collect())
    assert found == [("2023|1|44|1", _day(d), _day(6), 90.0, 90.0, True, False) for d in (8, 9)]


def test_what_each_landing_brought(season):
    found = {r.landed_at.day: (r.races, r.rows, r.new_key_rows, r.null_key_rows) for r in a.landing_batch_audit_of(season[1]).collect()}
    assert found == {6: (1, 4, 3, 1), 8: (1, 3, 1, 0), 9: (1, 1, 0, 0), 20: (1, 1, 1, 0)}


def test_drivers_who_changed_teams(spark):
    rows = [(2023, "ann", "red"), (2023, "ann", "blue"), (2023, "ann", "red"), (2022, "bo", "red"), (2023, "bo", "blue"), (2023, "cy", None)]
    found = a.driver_team_changes_of(spark.createDataFrame(rows, "year long, driver_id string, team_id string")).collect()
    assert [tuple(r) for r in found] == [(2023, "ann", 2, ["blue", "red"])]
