"""Landing writes, trial run, latest-wins load, publishing and the refresh."""

import os

import pytest
from pyspark.sql import functions as F

from pitwall import sql
from pitwall.operators.quality import CHECKS
from pitwall.plans import loads, publish
from pitwall.plans.models import Models
from pitwall.plans.quality import quality_report
from pitwall.plans.staging import stored_laps, stored_results
from pitwall.sources.landing import landed_laps, landed_results
from pitwall.sources.landing_writer import land_races, read_landed_lap_folders
from pitwall.sources.storage import fresh_dir
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("job,name", [
    (loads.land_race_files, "land_race_files"),
    (loads.trial_first_race, "trial_first_race"),
    (loads.upsert_corrected_results, "upsert_corrected_results"),
    (publish.publish_models, "publish_models"),
    (publish.rebuild_season_models, "rebuild_season_models"),
])
def test_sink_matches_sql(spark, landing, job, name):
    df = job(spark, landing)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(landing), sql.statement(name)))


def test_landing_replaces_only_written_races(spark, small_dir):
    from pitwall.sources.landing import LAP_TABLE, calendar, scan_lap_files, table_path
    root = f"{fresh_dir(spark, 'landing-test')}/laps"
    laps = scan_lap_files(spark, table_path(small_dir, LAP_TABLE))
    cal = calendar(spark, small_dir)
    land_races(laps, cal, root)
    before = read_landed_lap_folders(spark, root).groupBy("year", "event_id").count().collect()
    one = laps.select("year", "event_id").orderBy("year", "event_id").first()
    # Rewrite one race with a single row: only that race's folder changes.
    single = laps.where((F.col("year") == one.year) & (F.col("event_id") == one.event_id)).orderBy("LapNumber").limit(1)
    land_races(single, cal, root)
    after = {(r.year, r.event_id): r["count"] for r in
             read_landed_lap_folders(spark, root).groupBy("year", "event_id").count().collect()}
    for r in before:
        expected = 1 if (r.year, r.event_id) == (one.year, one.event_id) else r["count"]
        assert after[(r.year, r.event_id)] == expected


def test_refresh_gates_checks(spark, landing):
    report = publish.refresh_season(spark, landing).collect()
    assert [(r.model, r.column_name, r.check_name) for r in report] == CHECKS
    year = loads.latest_season(spark, landing)
    season = Models(
        stored_laps(landed_laps(spark, landing).where(F.col("year") == year)),
        stored_results(landed_results(spark, landing).where(F.col("year") == year)),
    )
    from pitwall.operators.quality import quality_report_of
    full = {(r.model, r.column_name, r.check_name): r.failures
            for r in quality_report_of({n: season.model(n) for n in season_models()}).collect()}
    passed = {}
    for m in publish.ORDER:
        ran = all(passed.get(d, False) for d in publish.DEPENDS[m])
        mine = [r for r in report if r.model == m]
        if ran:
            for r in mine:
                assert r.failures == full[(r.model, r.column_name, r.check_name)]
        else:
            assert all(r.failures is None for r in mine)
        passed[m] = ran and all(r.failures == 0 for r in mine)


def season_models():
    from pitwall.plans.models import MODEL_NAMES
    return MODEL_NAMES


def test_quality_report_is_whole(spark, small_dir):
    assert quality_report(spark, small_dir).count() == 25


def test_rebuild_leaves_other_seasons_untouched(spark, small_dir):
    ms = loads_models(spark, small_dir)
    store = publish.ModelStore(spark, fresh_dir(spark, "rebuild-test"))
    publish.publish_all(ms, store)
    year = loads.latest_season(spark, small_dir)
    before = {n: sorted(f for f in store.read(n).inputFiles() if f"year={year}" not in f)
              for n in publish.SEASON_MODELS}
    counts = {n: store.read(n).where(F.col("year") != year).count() for n in publish.SEASON_MODELS}
    publish.rebuild_season(ms, store, year)
    for n in publish.SEASON_MODELS:
        after = sorted(f for f in store.read(n).inputFiles() if f"year={year}" not in f)
        assert after == before[n]
        assert store.read(n).where(F.col("year") != year).count() == counts[n]


def loads_models(spark, root):
    from pitwall.plans.models import models
    return models(spark, root)


def test_second_refresh_run_is_refused(spark, small_dir):
    folder = fresh_dir(spark, "lock-test")
    with publish.single_run(spark, folder):
        with pytest.raises(Exception):
            with publish.single_run(spark, folder):
                pass
    with publish.single_run(spark, folder):
        pass


def test_trial_without_landed_laps_is_empty(spark, small_dir):
    # No season 1999 exists in the landing: no event, nothing landed, no rows.
    assert loads.trial_first_race(spark, small_dir, year=1999).count() == 0


def test_upsert_updates_matched_and_inserts_new(spark):
    import datetime as dt
    # Made-up stored and landed result rows keyed by (year, event_id, DriverNumber).
    t0 = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    t1 = t0 + dt.timedelta(days=30)
    schema = "year long, event_id long, DriverNumber string, Points double, loaded_at timestamp"
    stored = spark.createDataFrame([(2023, 1, "44", 25.0, t0), (2023, 1, "18", 18.0, t0)], schema)
    batch = spark.createDataFrame([(2023, 1, "18", 0.0, t1), (2023, 2, "18", 25.0, t1)], schema)
    cols = ["year", "event_id", "DriverNumber", "Points", "loaded_at"]
    got = {(r.event_id, r.DriverNumber): r.Points
           for r in loads.upsert_rows(stored, batch, ["year", "event_id", "DriverNumber"], cols).collect()}
    assert got == {(1, "44"): 25.0, (1, "18"): 0.0, (2, "18"): 25.0}


def test_warehouse_keeps_seasons_and_refuses_a_second_run(spark, small_dir):
    from pitwall.plans.loads import Warehouse
    folder = fresh_dir(spark, "lasting")
    for year in (2022, 2023):
        publish.refresh_season(spark, small_dir, year=year, warehouse=folder)
    years = {r[0] for r in Warehouse(spark, f"{folder}/raw").laps.read().select("year").distinct().collect()}
    assert years == {2022, 2023}
    with publish.single_run(spark, folder):
        with pytest.raises(publish.RunInProgress):
            publish.refresh_season(spark, small_dir, year=2023, warehouse=folder)
    with publish.single_run(spark, folder):
        pass


def test_a_live_run_is_never_too_old(spark, small_dir):
    import time
    folder = fresh_dir(spark, "lock-test")
    with publish.single_run(spark, folder, expires_seconds=2):
        time.sleep(4)
        with pytest.raises(publish.RunInProgress):
            with publish.single_run(spark, folder, expires_seconds=2):
                pass


def test_a_crashed_run_holds_the_folder_for_a_while(spark):
    import time
    folder = fresh_dir(spark, "lock-test")
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/_runs/1")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()
    with pytest.raises(publish.RunInProgress):
        with publish.single_run(spark, folder, expires_seconds=60):
            pass
    time.sleep(2)
    with publish.single_run(spark, folder, expires_seconds=1):
        pass


def test_backfill_ends_like_one_report_over_all_seasons(spark, small_dir):
    folder = fresh_dir(spark, "backfill-test")
    rows = publish.backfill_warehouse(spark, small_dir, warehouse=folder).collect()
    years = publish.landed_years(spark, small_dir)
    assert [r.loaded_year for r in rows] == [y for y in years for _ in CHECKS]
    whole = {tuple(r)[:3]: r.failures for r in quality_report(spark, small_dir).collect()}
    last = {tuple(r)[1:4]: r.failures for r in rows if r.loaded_year == years[-1]}
    assert last.keys() == whole.keys()
    assert all(n is None or n == whole[check] for check, n in last.items())
    laps = loads.Warehouse(spark, f"{folder}/raw").laps
    before = laps.read().where("lap_id IS NOT NULL").count()
    publish.refresh_season(spark, small_dir, year=years[0], warehouse=folder)
    assert laps.read().where("lap_id IS NOT NULL").count() == before


def test_trial_refresh_loads_one_race(spark, small_dir):
    folder = fresh_dir(spark, "trial-test")
    publish.refresh_season(spark, small_dir, warehouse=folder, trial=True)
    races = loads.Warehouse(spark, f"{folder}/raw").laps.read().select("year", "event_id").distinct().collect()
    year = loads.latest_season(spark, small_dir)
    assert [tuple(r) for r in races] in ([], [(year, loads.first_race(loads.calendar(spark, small_dir), year))])
