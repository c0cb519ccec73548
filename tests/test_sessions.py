"""Taking downloads into the raw tables, with and without a broken race."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitwall.functions.values import iso_timestamp
from pitwall.plans import sessions
from pitwall.plans.sessions import each_race, ingest_sessions
from pitwall.schemas import LANDED_LAP_FIELDS, LANDED_RESULT_FIELDS
from pitwall.sources.storage import fresh_dir
from tests.test_plans import plan_text

UTC = dt.timezone.utc
LANDED = dt.datetime(2023, 4, 1, tzinfo=UTC)


@pytest.fixture
def download(spark):
    """A made-up download: five races of two cars; race 4 is not in the calendar, event 0 is a test, race 5 has no results."""
    events = [(2023, n) for n in (0, 1, 2, 3, 4, 5)]
    laps = spark.createDataFrame(
        [(y, n, car, float(lap), dt.timedelta(seconds=90, microseconds=n), dt.datetime(2023, 3, 26, 1, 30, lap, tzinfo=UTC), LANDED)
         for y, n in events for car in ("1", None) for lap in (1, 2)],
        "year long, event_id long, DriverNumber string, LapNumber double, LapTime interval day to second, LapStartDate timestamp, landed_at timestamp")
    results = spark.createDataFrame([(y, n, "1", dt.timedelta(hours=1, seconds=n), LANDED) for y, n in events[:5]],
                                    "year long, event_id long, DriverNumber string, Time interval day to second, landed_at timestamp")
    have = {"year", "event_id", "DriverNumber", "LapNumber", "LapTime", "LapStartDate", "Time", "landed_at"}
    laps = laps.select("*", *[F.lit(None).cast(t).alias(c) for c, t in LANDED_LAP_FIELDS if c not in have - {"Time"}])
    results = results.select("*", *[F.lit(None).cast(t).alias(c) for c, t in LANDED_RESULT_FIELDS if c not in have | {"event_name"}])
    cal = spark.createDataFrame([(2023, 0, "Test", "testing"), (2023, 1, "A/B Grand Prix", None), (2023, 2, "Two", "sprint"),
                                 (2023, 2, "Another two", "sprint"), (2023, 3, "Three", "conventional"), (2023, 5, "Five", "conventional")],
                                "year long, RoundNumber long, EventName string, EventFormat string")
    return laps, results, cal


def _row(event, name, results=1):
    return (2023, event, name, 4, results, pytest.approx(360 + 4e-6 * event), 3600.0 + event if results else None, "2023-03-26T01:30:01.000000Z")


def test_races_of_the_calendar_are_stored(spark, download):
    done = ingest_sessions(*download, fresh_dir(spark, "sessions-test"))
    assert sorted(tuple(r) for r in done.report.collect()) == [_row(1, "A_B_Grand_Prix"), _row(2, "Another_two"), _row(3, "Three"), _row(5, "Five", 0)]
    assert done.failed.isEmpty()


def test_landed_races_are_loaded_without_a_shuffle_for_the_failed_ones(spark, download, monkeypatch):
    load, plans = sessions.load_files, []

    def loaded(table, rows, *files):
        plans.append(plan_text(rows, spark))
        return load(table, rows, *files)
    monkeypatch.setattr(sessions, "load_files", loaded)
    ingest_sessions(*download, fresh_dir(spark, "sessions-test"))
    assert len(plans) == 2 and not any("SortMergeJoin" in p for p in plans)


def test_repeats_and_missing_values_are_stored(spark, download):
    laps, results, cal = download
    event = F.col("event_id")
    laps = laps.where(event != 1).withColumns({  # made-up gaps: race 2 has no dates, race 3 no lap numbers
        "LapStartDate": F.when(event != 2, F.col("LapStartDate")), "LapNumber": F.when(event != 3, F.col("LapNumber"))})
    done = ingest_sessions(laps.union(laps), results.union(results), cal, fresh_dir(spark, "sessions-test"))
    start = "2023-03-26T01:30:01.000000Z"
    assert [(r.event_id, r.laps, r.results, r.first_lap_start) for r in done.report.orderBy("event_id").collect()] == [
        (1, 0, 2, None), (2, 8, 2, None), (3, 8, 2, start), (5, 8, 0, start)]


def test_an_empty_download_stores_nothing(spark, download):
    laps, results, cal = download
    done = ingest_sessions(laps.limit(0), results.limit(0), cal, fresh_dir(spark, "sessions-test"))
    assert done.report.isEmpty() and done.failed.isEmpty()


@pytest.mark.parametrize("broken", ["laps", "results"])
def test_a_broken_race_is_reported_and_the_others_go_on(spark, download, broken):
    laps, results, cal = download
    fails = F.when(F.col("event_id") == 2, F.raise_error(F.lit("unreadable"))).otherwise(F.col("DriverNumber"))
    laps, results = (rows.withColumn("DriverNumber", fails) if name == broken else rows for name, rows in (("laps", laps), ("results", results)))
    done = ingest_sessions(laps, results, cal, fresh_dir(spark, "sessions-test"))
    assert [r.event_id for r in done.report.orderBy("event_id").collect()] == [1, 3, 5]
    assert [(r.year, r.event_id) for r in done.failed.collect()] == [(2023, 2)]


def test_few_runs_find_the_broken_races(spark):
    races, runs = spark.range(500).selectExpr("2023L AS year", "id AS event_id").checkpoint(), []

    def job(chosen):
        runs.append(1)
        races.where(chosen).select(F.when(F.col("event_id").isin(7, 300), F.raise_error(F.lit("bad"))).otherwise(F.lit("ok")).alias("x")).collect()
    assert sorted(event for _, event, _ in each_race(job, races)) == [7, 300]
    assert len(runs) < 50


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_dates_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:  # half past two on the day that New York's clocks skip that hour
        rows = spark.range(1).select(iso_timestamp(F.timestamp_micros(F.lit(1678588200_000120)), True).alias("utc"),
                                     iso_timestamp(F.lit("2023-03-12 02:30:00.5").cast("timestamp_ntz"), False).alias("local")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(rows) == ("2023-03-12T02:30:00.000120Z", "2023-03-12T02:30:00.500000Z")
