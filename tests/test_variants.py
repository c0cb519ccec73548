"""Variants of the hand-worked race, and properties of the models and loads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pitwall.operators.quality import check_relationship, check_unique
from pitwall.plans.loads import LAP_KEY, keyed_laps, merge_season
from pitwall.plans.models import Models, models
from pitwall.plans.staging import stage_laps, stored_laps, stored_results
from pitwall.schemas import CONFORMED_LAP_FIELDS, CONFORMED_RESULT_FIELDS, struct
from pitwall.sources.raw_tables import lap_table
from pitwall.sources.storage import fresh_dir
from tests.test_golden import LANDED, LAPS, RESULTS, TEAM

LATER = LANDED + dt.timedelta(days=3)


def lap_rows(spark, laps=LAPS, landed=LANDED):
    cols = [n for n, _ in CONFORMED_LAP_FIELDS]
    out = []
    for car, lap, stint, comp, life, t, pin, pout, status in laps:
        row = dict.fromkeys(cols)
        row.update(year=2023, event_id=1, DriverNumber=car, LapNumber=lap, Stint=stint, Compound=comp,
                   TyreLife=life, LapTime=t, PitInTime=pin, PitOutTime=pout, TrackStatus=status,
                   Team=TEAM.get(car, "Beta"), landed_at=landed)
        out.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(out, struct(CONFORMED_LAP_FIELDS))


def result_rows(spark, results=RESULTS):
    cols = [n for n, _ in CONFORMED_RESULT_FIELDS]
    out = []
    for ev, car, tname, tid, bname, pos, cpos, time, status, pts in results:
        row = dict.fromkeys(cols)
        row.update(year=2023, event_id=ev, event_name=f"Race_{ev}", DriverNumber=car, TeamName=tname,
                   TeamId=tid, BroadcastName=bname, Position=pos, ClassifiedPosition=cpos, Time=time,
                   Status=status, Points=pts, landed_at=LANDED)
        out.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(out, struct(CONFORMED_RESULT_FIELDS))


def load(spark, *batches):
    table = lap_table(spark, f"{fresh_dir(spark, 'variant')}/laps_raw").ensure()
    for batch in batches:
        merge_season(table, keyed_laps(batch), LAP_KEY, 2023)
    return table


def test_first_load_wins(spark):
    changed = [("44", 2, 1, "SOFT", 2, 89.0, None, None, "1") if r[:2] == ("44", 2) else r for r in LAPS]
    table = load(spark, lap_rows(spark), lap_rows(spark, changed, LATER))
    raw = table.read()
    assert raw.count() == 22
    assert raw.where("DriverNumber = '44' AND LapNumber = 2").first().LapTime == 90.0


def test_repeats_in_one_batch_are_all_inserted(spark):
    table = load(spark, lap_rows(spark, LAPS + [LAPS[0]]))
    assert table.read().count() == 23
    stg = stage_laps(table.read())
    assert check_unique(stg, "lap_id").count() == 1


def test_keyless_rows_come_back_every_load(spark):
    keyless = ("44", None, 2, "HARD", 5, 92.0, None, None, "1")
    table = load(spark, lap_rows(spark, LAPS + [keyless]), lap_rows(spark, LAPS + [keyless], LATER))
    assert table.read().count() == 24
    assert stage_laps(table.read()).count() == 22


def test_team_id_shared_name_doubles_laps(spark):
    results = [r if r[:2] != (2, "18") else (2, "18", "Beta", "beta2", None, 2, "R", None, "Engine", 0.0)
               for r in RESULTS]
    ms = Models(stored_laps(lap_rows(spark)), stored_results(result_rows(spark, results)))
    assert ms.fct_laps.count() == 32


def test_only_clear_is_string_equality(spark):
    laps = [("44", 3, 1, "SOFT", 3, 90.5, None, None, "11") if r[:2] == ("44", 3) else r for r in LAPS]
    ms = Models(stored_laps(lap_rows(spark, laps)), stored_results(result_rows(spark)))
    got = {(r.driver_number, r.lap_number) for r in ms.rpt_tyre_degradation.collect()}
    assert ("44", 3) not in got and ("44", 2) in got


def test_missing_dimension_row_fails_relationship(spark):
    ms = Models(stored_laps(lap_rows(spark)), stored_results(result_rows(spark)))
    dim = ms.dim_season_drivers_teams.where(~((F.col("driver_number") == "44") & (F.col("team_id") == "alpha")))
    assert check_relationship(ms.fct_laps, "season_driver_team_key", dim, "season_driver_team_key").count() == 12


def test_results_do_not_depend_on_partitioning(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    base = models(spark, root)
    a = sorted(map(tuple, base.rpt_tyre_degradation.collect()))
    shuffled = Models(base.raw_laps.repartition(13), base.raw_results.repartition(3))
    b = sorted(map(tuple, shuffled.rpt_tyre_degradation.collect()))
    assert a == b


def test_every_result_reaches_the_pace_report(spark, data_root):
    ms = models(spark, os.path.join(data_root, "sf0.01"))
    missing = ms.fct_results.select("result_id").join(
        ms.rpt_race_result_vs_pace.select("result_id"), "result_id", "left_anti")
    assert missing.count() == 0
