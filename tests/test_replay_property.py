"""The one-pass replay of season loads against a literal replay, on random landings."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.functions.keys import lap_key_present, with_lap_id
from pitwall.operators.replay import landed_files, loads_in_turn
from pitwall.plans.loads import LAP_KEY, keyed_laps
from pitwall.schemas import CONFORMED_LAP_FIELDS, RAW_LAP_COLUMNS, struct

BASE = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)

# Made-up landed lap rows: (season, race, car, lap or None, landing number, lap time).
row = st.tuples(st.sampled_from([2022, 2023]), st.integers(1, 3), st.sampled_from(["1", "7", None]),
                st.one_of(st.none(), st.integers(1, 4)), st.integers(0, 4), st.sampled_from([90.0, 91.5]))


def literal(rows):
    """Load every landing time of each season in turn, as the merge is specified."""
    out = []
    for season in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == season]
        stored = set()
        for t in sorted({r[4] for r in mine}):
            latest = {}
            for r in mine:
                if r[4] <= t:
                    latest[r[1]] = max(latest.get(r[1], -1), r[4])
            batch = [r for r in mine if r[4] == latest.get(r[1])]
            fresh = [r for r in batch if r[3] is None or (r[1], r[2] or "", r[3]) not in stored]
            stored.update((r[1], r[2] or "", r[3]) for r in fresh if r[3] is not None)
            out += [(r[0], r[1], r[2], r[3], r[5], t) for r in fresh]
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=14))
def test_replay_matches_literal_loads(spark, rows):
    cols = [n for n, _ in CONFORMED_LAP_FIELDS]
    data = []
    for season, race, car, lap, landing, t in rows:
        rec = dict.fromkeys(cols)
        rec.update(year=season, event_id=race, DriverNumber=car, LapNumber=lap, LapTime=t,
                   landed_at=BASE + dt.timedelta(hours=landing))
        data.append(tuple(rec[c] for c in cols))
    df = keyed_laps(spark.createDataFrame(data, struct(CONFORMED_LAP_FIELDS)))
    got = loads_in_turn(df, landed_files(df, lap_key_present()), lap_key_present(), LAP_KEY, with_lap_id, RAW_LAP_COLUMNS)
    got_rows = sorted(
        ((r.year, r.event_id, r.DriverNumber, r.LapNumber, r.LapTime,
          round((r.loaded_at - BASE.replace(tzinfo=None)).total_seconds() / 3600))
         for r in got.select("year", "event_id", "DriverNumber", "LapNumber", "LapTime",
                             F.col("loaded_at")).collect()), key=repr)
    assert got_rows == literal(rows)
