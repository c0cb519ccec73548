"""A hand-worked race: every rule of the three reports on a few made-up laps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.plans.models import Models
from pitwall.plans.staging import stored_laps, stored_results
from pitwall.schemas import CONFORMED_LAP_FIELDS, CONFORMED_RESULT_FIELDS, struct

LANDED = dt.datetime(2023, 3, 6, 12, 0, tzinfo=dt.timezone.utc)

# Made-up laps of one race: (car, lap, stint, compound, tyre life, lap time,
# pit-in, pit-out, status); team by car.
LAPS = [
    ("44", 1, 1, "SOFT", 1, 92.0, None, None, "1"),
    ("44", 2, 1, "SOFT", 2, 90.0, None, None, "1"),
    ("44", 3, 1, "SOFT", 3, 90.5, None, None, "1"),
    ("44", 4, 1, "SOFT", 4, 99.0, None, None, "12"),
    ("44", 5, 1, "SOFT", 5, 91.0, None, None, "1"),
    ("44", 6, 1, "SOFT", 6, 91.75, None, None, "1"),
    ("44", 7, 1, "SOFT", 7, 95.0, 650.0, None, "1"),
    ("44", 8, 2, "HARD", 1, 112.0, None, 672.5, "1"),
    ("44", 9, 2, "HARD", 2, 91.0, None, None, "1"),
    ("44", 10, 2, "HARD", 3, 91.25, None, None, "1"),
    ("44", 11, 2, "HARD", 4, None, None, None, "1"),
    ("44", 12, 2, "HARD", None, 91.5, None, None, "1"),
    ("18", 1, 1, "MEDIUM", 1, 100.0, None, 5.0, "1"),
    ("18", 2, 1, "MEDIUM", 2, 96.0, 200.0, None, "15"),
    ("18", 3, 2, "MEDIUM", 1, 120.0, 330.0, 230.0, "51"),
    ("18", 4, 3, "HARD", 1, 118.0, 450.0, 355.0, "1"),
    ("18", 5, 4, "HARD", 1, 150.0, 600.0, 510.0, None),
    ("18", 6, 5, "SOFT", 1, 115.0, 720.0, 620.0, "4"),
    ("18", 7, 6, "SOFT", 1, 116.0, 830.0, 741.0, ""),
    ("18", 8, 7, None, 1, 93.0, None, None, "1"),
    ("18", 9, 7, None, 2, 93.5, None, None, "1"),
    ("18", 10, 8, "SOFT", 1, 110.0, None, 825.0, "1"),
]
TEAM = {"44": "Alpha", "18": "Beta"}

# Made-up results: (event, car, team name, team id, broadcast name, position,
# classified position, time, status, points).
RESULTS = [
    (1, "44", "Alpha", "alpha", "A ONE", 1, "1", 5400.0, "Finished", 25.0),
    (1, "18", "Beta", "beta", "B TWO", 2, "2", None, "+2 Laps", 18.0),
    (1, "2", "Beta", "beta", "C THREE", None, "W", None, None, 0.0),
    (2, "2", "Alpha", "alpha", "C THREE", 1, "1", 5500.0, "Finished", 25.0),
    (2, "18", "Beta", "beta", None, 2, "R", None, "Engine", 0.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    lap_cols = [n for n, _ in CONFORMED_LAP_FIELDS]
    laps = []
    for car, lap, stint, comp, life, t, pin, pout, status in LAPS:
        row = dict.fromkeys(lap_cols)
        row.update(year=2023, event_id=1, DriverNumber=car, LapNumber=lap, Stint=stint, Compound=comp,
                   TyreLife=life, LapTime=t, PitInTime=pin, PitOutTime=pout, TrackStatus=status,
                   Team=TEAM[car], landed_at=LANDED)
        laps.append(tuple(row[c] for c in lap_cols))
    res_cols = [n for n, _ in CONFORMED_RESULT_FIELDS]
    results = []
    for ev, car, tname, tid, bname, pos, cpos, time, status, pts in RESULTS:
        row = dict.fromkeys(res_cols)
        row.update(year=2023, event_id=ev, event_name=["", "North_Grand_Prix", "East_West_Grand_Prix"][ev],
                   DriverNumber=car, TeamName=tname, TeamId=tid, BroadcastName=bname, Position=pos,
                   ClassifiedPosition=cpos, Time=time, Status=status, Points=pts, landed_at=LANDED)
        results.append(tuple(row[c] for c in res_cols))
    lap_df = spark.createDataFrame(laps, struct(CONFORMED_LAP_FIELDS))
    res_df = spark.createDataFrame(results, struct(CONFORMED_RESULT_FIELDS))
    return Models(stored_laps(lap_df), stored_results(res_df))


def test_status_and_dimension(golden):
    assert golden.int_track_status.count() == 6
    dim = {(r.driver_number, r.team_id): r for r in golden.dim_season_drivers_teams.collect()}
    assert len(dim) == 4
    assert dim[("18", "beta")].broadcast_name == "B TWO"
    res = {(r.event_id_within_year, r.driver_number): r for r in golden.fct_results.collect()}
    assert sorted(k for k, r in res.items() if r.has_finished_status) == [(1, "44"), (2, "2")]
    assert res[(1, "2")].not_classified_reason == "W" and res[(2, "18")].not_classified_reason == "R"
    assert res[(1, "44")].not_classified_reason is None


def test_tyre_degradation(golden):
    got = sorted((r.driver_number, r.lap_number, r.slowed_down_by_seconds)
                 for r in golden.rpt_tyre_degradation.collect())
    assert got == sorted([("44", 2, -2.0), ("44", 3, 0.5), ("44", 6, 0.75), ("44", 10, 0.25),
                          ("18", 9, 0.5)])


def test_pit_efficiency(golden):
    got = {(r.driver_number, r.lap_number): (r.previous_pit_in_time_seconds,
                                            r.previous_lap_final_track_status,
                                            r.pit_length_seconds, r.is_valid_pit_efficiency_event)
           for r in golden.rpt_pit_efficiency.collect()}
    assert got == {
        ("44", 7): (None, None, None, False),
        ("44", 8): (650.0, "1", 22.5, True),
        ("18", 1): (None, None, None, False),
        ("18", 2): (None, "1", None, False),
        ("18", 3): (200.0, "5", 30.0, False),
        ("18", 4): (330.0, "1", 25.0, True),
        ("18", 5): (450.0, "1", 60.0, False),
        ("18", 6): (600.0, None, 20.0, False),
        ("18", 7): (720.0, "4", 21.0, True),
        ("18", 10): (830.0, "", -5.0, True),
    }


def test_result_vs_pace(golden):
    rows = golden.rpt_race_result_vs_pace.collect()
    assert len(rows) == 6
    got = {(r.event_id_within_year, r.driver_number, r.compound): (
        r.number_of_clear_laps_used, r.avg_clear_lap_time_seconds, r.avg_lap_degradation_seconds,
        r.max_lap_degradation_seconds, r.number_of_valid_pit_events, r.avg_valid_pit_length_seconds,
        r.max_valid_pit_length_seconds, r.total_valid_pit_length_seconds) for r in rows}
    assert got[(1, "44", "SOFT")] == (3, 90.75, -0.25, 0.75, 1, 22.5, 22.5, 22.5)
    assert got[(1, "44", "HARD")] == (1, 91.25, 0.25, 0.25, 1, 22.5, 22.5, 22.5)
    n, mean_lap, mean_deg, max_deg, stops, mean_stop, max_stop, total = got[(1, "18", None)]
    assert (n, mean_lap, mean_deg, max_deg, stops, max_stop, total) == (1, 93.5, 0.5, 0.5, 3, 25.0, 41.0)
    assert mean_stop == pytest.approx(13.666666666666666)
    for key in ((1, "2", None), (2, "2", None), (2, "18", None)):
        assert got[key] == (None,) * 8


def test_no_valid_stop_is_zero_not_null(golden):
    """An entry whose only pit laps are invalid has a count of 0 and NULL sums."""
    pits = golden.rpt_pit_efficiency.where(~((F.col("driver_number") == "44") & (F.col("lap_number") == 8)))
    from pitwall.plans.reports import pit_summary
    row = pit_summary(pits).where(F.col("driver_number") == "44").first()
    assert row.number_of_valid_pit_events == 0 and row.total_valid_pit_length_seconds is None
