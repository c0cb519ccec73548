"""Season loads: SQL comparison, a literal replay, and restart safety."""

import os

import pandas as pd
import pytest

from pitwall import sql
from pitwall.plans import loads
from tests.compare import assert_same_rows, duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, data_root):
    return os.path.join(data_root, request.param)


def test_resume_after_stop_equals_uninterrupted(spark, landing):
    resumed = rows_of_spark(loads.resume_after_stop(spark, landing))
    straight = rows_of_spark(loads.load_all_seasons(spark, landing))
    assert_same_rows(resumed, straight)


def _literal_replay(landed: pd.DataFrame, id_col: str) -> pd.DataFrame:
    """Load each landing time in turn, exactly as the merge is specified."""
    table = []
    stored: set = set()
    for t in sorted(landed["landed_at"].unique()):
        upto = landed[landed["landed_at"] <= t]
        latest = upto.groupby(["year", "event_id"])["landed_at"].transform("max")
        batch = upto[upto["landed_at"] == latest]
        fresh = batch[batch[id_col].isna() | ~batch[id_col].isin(stored)].copy()
        fresh["loaded_at"] = t
        stored.update(int(i) for i in fresh[id_col].dropna())
        table.append(fresh)
    return pd.concat(table)


@pytest.mark.parametrize("kind", ["laps", "results"])
def test_replay_equals_literal_loads(spark, data_root, kind):
    landing = os.path.join(data_root, "odd")
    con = duck(landing)
    year = con.execute("SELECT max(year) FROM lap_timing").fetchone()[0]
    source, id_col = ("landed_laps", "lap_id") if kind == "laps" else ("landed_results", "result_id")
    rows = con.execute(
        f"WITH {source} AS ({sql.statement(source)}) "
        f"SELECT *, ('0x' || substr(md5(k), 1, 16))::UBIGINT::BIT::BIGINT AS {id_col} FROM ("
        f"SELECT *, CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|' || "
        + ("coalesce(DriverNumber, '') || '|' || CAST(LapNumber AS VARCHAR)" if kind == "laps"
           else "DriverNumber")
        + f" AS k FROM {source}) WHERE year = {year}"
    ).df()
    expected = _literal_replay(rows, id_col)
    job = loads.load_season_laps if kind == "laps" else loads.load_season_results
    got = job(spark, landing, year=year)
    cols = got.columns
    exp_rows = [tuple(None if pd.isna(v) else v for v in r) for r in expected[cols].itertuples(index=False)]
    assert_same_rows(rows_of_spark(got), exp_rows)


def test_catalog_ranks_match_a_plain_sort(spark):
    import datetime as dt
    from pitwall.operators.replay import load_catalog
    # Made-up landing times: several in one second, across hours and seasons.
    base = dt.datetime(2023, 3, 5, 13, 59, 59, tzinfo=dt.timezone.utc)
    stamps = [base + dt.timedelta(microseconds=m) for m in (0, 5, 999_999)] + \
             [base + dt.timedelta(seconds=s) for s in (1, 2, 3600, 7201)]
    rows = [(y, 1, t) for y in (2022, 2023) for t in stamps] + [(2023, 2, stamps[0])]
    files = spark.createDataFrame(rows, "year long, event_id long, landed_at timestamp")
    got = sorted((r.year, r.load_no, r.load_at) for r in load_catalog(files).collect())
    want = sorted((y, i, t) for y in (2022, 2023) for i, t in enumerate(sorted(set(stamps))))
    assert [(y, n) for y, n, _ in got] == [(y, n) for y, n, _ in want]
    assert [t.timestamp() for _, _, t in got] == [t.timestamp() for _, _, t in want]


def test_file_that_becomes_visible_late_is_loaded(spark, mid_dir):
    import datetime as dt
    from pyspark.sql import functions as F
    from pitwall.sources.landing import landed_laps
    from pitwall.sources.raw_tables import lap_table
    from pitwall.sources.storage import fresh_dir
    laps = loads.keyed_laps(landed_laps(spark, mid_dir))
    year = laps.agg(F.max("year")).first()[0]
    one, two = [r[0] for r in laps.where(f"year = {year}").select("event_id").distinct().orderBy("event_id").limit(2).collect()]
    noon = dt.datetime(2024, 1, 1, 12)
    early = laps.where(f"year = {year} AND event_id = {one}").withColumn("landed_at", F.lit(noon))
    late = laps.where(f"year = {year} AND event_id = {two}").withColumn("landed_at", F.lit(noon - dt.timedelta(hours=1)))
    table = lap_table(spark, f"{fresh_dir(spark, 'late')}/laps_raw").ensure()
    assert loads.merge_season(table, early, loads.LAP_KEY, year) > 0
    both = early.unionByName(late)
    assert loads.merge_season(table, both, loads.LAP_KEY, year) > 0
    stored = {r[0] for r in table.read().select("event_id").distinct().collect()}
    assert stored == {one, two}
    assert loads.merge_season(table, both, loads.LAP_KEY, year) == 0


@pytest.mark.parametrize("step", ["write_rows", "write_files", "commit"])
@pytest.mark.parametrize("after", [False, True], ids=["before", "after"])
def test_interrupted_season_is_loaded_later(spark, small_dir, monkeypatch, step, after):
    from pitwall.sources.landing import landed_laps
    from pitwall.sources.raw_tables import RawTable, lap_table
    from pitwall.sources.storage import fresh_dir
    laps = loads.keyed_laps(landed_laps(spark, small_dir))
    years = sorted(r[0] for r in laps.select("year").distinct().collect())[-2:]
    whole = lap_table(spark, f"{fresh_dir(spark, 'whole')}/laps_raw").ensure()
    expected = [loads.merge_season(whole, laps, loads.LAP_KEY, year) for year in years]
    table, done = lap_table(spark, f"{fresh_dir(spark, 'stopped')}/laps_raw").ensure(), getattr(RawTable, step)

    def stopped(*args):
        if after:
            done(*args)
        raise loads.Interrupted(step)
    with monkeypatch.context() as patch:
        patch.setattr(RawTable, step, stopped)
        with pytest.raises(loads.Interrupted):
            loads.merge_season(table, laps, loads.LAP_KEY, years[0])
    assert loads.merge_season(table, laps, loads.LAP_KEY, years[1]) == expected[1]
    again = loads.merge_season(table, laps, loads.LAP_KEY, years[0])
    assert again == (0 if step == "commit" and after else expected[0])
    assert_same_rows(rows_of_spark(table.read()), rows_of_spark(whole.read()))


def test_landing_times_are_ranked_once(spark, small_dir):
    from pitwall.operators.replay import landed_files, loads_in_turn
    from pitwall.sources.landing import landed_laps
    from pitwall.sources.raw_tables import lap_table
    from tests.test_plans import plan_text
    table, laps = lap_table(spark, "unused"), loads.keyed_laps(landed_laps(spark, small_dir))
    files = landed_files(laps, table.has_key()).checkpoint()
    assert not files.where("keyless > 0").isEmpty()
    plan = plan_text(loads_in_turn(laps, files, table.has_key(), loads.LAP_KEY, table.add_id, table.columns), spark)
    windows = [line for line in plan.splitlines() if line.startswith("(") and line.endswith(") Window")]
    assert len(windows) == 2  # the first landing of a key and the next landing of a race


def test_keyless_and_repeated_laps_of_loaded_files(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from pitwall.schemas import CONFORMED_LAP_FIELDS
    from pitwall.sources.raw_tables import lap_table
    from pitwall.sources.storage import fresh_dir
    one, two = dt.datetime(2023, 4, 1), dt.datetime(2023, 4, 2)
    # Made-up laps of two races, each with a lap that has no number; the first race repeats a lap.
    laps = spark.createDataFrame([(2023, 1, 1, one), (2023, 1, 1, one), (2023, 1, None, one), (2023, 2, 1, two), (2023, 2, None, two)],
                                 "year long, event_id long, LapNumber long, landed_at timestamp")
    laps = loads.keyed_laps(laps.select("*", *[F.lit(None).cast(t).alias(c) for c, t in CONFORMED_LAP_FIELDS if c not in laps.columns]))
    table = lap_table(spark, f"{fresh_dir(spark, 'keyless')}/laps_raw").ensure()
    assert loads.merge_season(table, laps.where("event_id = 1"), loads.LAP_KEY, 2023) == 3
    assert loads.merge_season(table, laps, loads.LAP_KEY, 2023) == 3  # race 2, and once more the first race's lap without a number
    assert loads.merge_season(table, laps, loads.LAP_KEY, 2023) == 0
    assert loads.merge_season(table, laps.limit(0), loads.LAP_KEY, 2023) == 0
