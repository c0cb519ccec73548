"""Landings kept as one folder per race read like landed tables."""

import datetime as dt
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from pitwall.plans.loads import load_season_laps
from pitwall.sources import landing, landing_writer
from tests.compare import assert_same_rows, rows_of_spark


def test_race_folders_read_like_a_table(spark, small_dir, tmp_path):
    cal = landing.calendar(spark, small_dir)
    for table, scan, read in (("lap_timing", landing.scan_lap_files, landing.landed_laps),
                              ("race_results", landing.scan_result_files, landing.landed_results)):
        rows = scan(spark, landing.table_path(small_dir, table))
        landing_writer.land_races(rows, cal, f"{tmp_path}/{landing.RACE_FOLDERS[table]}")
        whole = read(spark, small_dir).join(landing_writer.testing_races(cal), ["year", "event_id"], "left_anti")
        found = read(spark, str(tmp_path))
        expected = rows_of_spark(landing_writer.latest_files(whole).select(found.columns))
        assert expected
        assert_same_rows(rows_of_spark(found), expected)


def test_columns_without_any_value_may_have_another_type(spark, tmp_path):
    # Made-up files of two races; the first knows no deletion flag and stores an untyped column.
    for year, flags in ((2018, pa.nulls(2)), (2023, pa.array([True, None]))):
        folder = tmp_path / "laps" / f"year={year}" / "event_id=1"
        folder.mkdir(parents=True)
        pq.write_table(pa.table({"DriverNumber": ["44", "44"], "LapNumber": [1.0, 2.0], "Deleted": flags,
                                 "landed_at": pa.array([dt.datetime(2024, 1, 1)] * 2, pa.timestamp("us", "UTC"))}),
                       folder / "part.parquet")
    found = landing.landed_laps(spark, str(tmp_path))
    assert sorted((r.year, r.LapNumber, r.Deleted) for r in found.collect()) == [
        (2018, 1, None), (2018, 2, None), (2023, 1, True), (2023, 2, None)]
    assert found.sparkSession.conf.get("spark.sql.parquet.enableVectorizedReader") == "true"
    assert load_season_laps(spark, str(tmp_path), year=2018).count() == 2


def test_downloaded_types_and_event_names_are_fixed_on_landing(spark, tmp_path):
    # Made-up downloads with durations and dates as a timing client returns them.
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    cal = spark.createDataFrame([(2023, 1, "East/West Grand Prix", "conventional"), (2023, 0, "Test", "testing")],
                                "year long, RoundNumber long, EventName string, EventFormat string")
    laps = spark.createDataFrame([(2023, 1, dt.timedelta(seconds=92, milliseconds=345), dt.datetime(2023, 3, 5, 14), at)],
                                 "year long, event_id long, LapTime interval day to second, LapStartDate timestamp_ntz, landed_at timestamp")
    landing_writer.land_races(laps, cal, f"{tmp_path}/laps")
    lap = landing_writer.read_landed_lap_folders(spark, f"{tmp_path}/laps").first()
    assert (lap.LapTime, lap.LapStartDate) == (92.345, "2023-03-05T14:00:00.000000Z")
    assert landing.landed_laps(spark, str(tmp_path)).first().landed_at is not None
    results = spark.createDataFrame([(2023, 1, "44", at), (2023, 0, "44", at), (2023, 7, "44", at)],
                                    "year long, event_id long, DriverNumber string, landed_at timestamp")
    landing_writer.land_results(results, cal, f"{tmp_path}/results")
    names = landing_writer.read_landed_result_folders(spark, f"{tmp_path}/results")
    assert {(r.event_id, r.event_name) for r in names.collect()} == {(1, "East_West_Grand_Prix"), (7, None)}


def _tasks(spark, job):
    """Number of Spark tasks that ``job`` runs."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        job()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for found in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(found).stageIds}
    return sum(tracker.getStageInfo(stage).numTasks for stage in stages)


def test_many_race_folders_are_listed_by_few_tasks(spark, tmp_path):
    races = spark.range(120).selectExpr("2023L AS year", "id AS event_id", "'44' AS DriverNumber")
    races.coalesce(1).write.partitionBy("year", "event_id").parquet(f"{tmp_path}/laps")
    for read in (lambda: landing_writer.read_landed_lap_folders(spark, f"{tmp_path}/laps"), lambda: landing.landed_laps(spark, str(tmp_path))):
        assert 0 < _tasks(spark, read) < 60
        assert read().count() == 120


def test_only_rows_of_latest_files_are_shuffled(spark, small_dir):
    rows = landing.scan_lap_files(spark, landing.table_path(small_dir, "lap_timing"))
    plan = landing_writer.latest_files(rows)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
