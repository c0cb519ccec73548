"""A standing warehouse after each batch of files, compared with full builds in SQL."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall import sql
from pitwall.plans import incremental
from pitwall.plans.incremental import StandingWarehouse, incremental_refresh, load_and_update, update_models
from pitwall.plans.loads import Interrupted
from pitwall.plans.models import MODEL_NAMES
from pitwall.sources.landing import landed_laps, landed_results
from pitwall.sources.storage import fresh_dir
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


def _races(con, name):
    """A model's rows by race."""
    found = con.execute(sql.statement(name))
    columns = [c[0] for c in found.description]
    race = [columns.index(c) for c in ("year", "event_id_within_year")]
    races = defaultdict(Counter)
    for row in found.fetchall():
        races[tuple(row[k] for k in race)][row] += 1
    return races


def _expected(landing):
    """Changed races of each half-year, from full builds over the files landed so far."""
    con, tables = duck(landing), ["lap_timing", "race_results"]
    for table in tables:
        con.execute(f"CREATE TABLE all_{table} AS SELECT * FROM {table}")
    stamps = [r[0] for table in tables for r in con.execute(f"SELECT DISTINCT landed_at FROM all_{table}").fetchall()]
    before = {name: {} for name in ("fct_laps", "fct_results", "stg_laps", "stg_results")}
    for start in sorted({dt.date(t.year, 7 if t.month > 6 else 1, 1) for t in stamps}):
        end = dt.date(start.year + (start.month == 7), 1 if start.month == 7 else 7, 1)
        for table in tables:
            con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM all_{table} WHERE landed_at < TIMESTAMPTZ '{end} 00:00:00+00'")
        now = {name: _races(con, name) for name in before}

        def size(tables, name, race):
            return sum(tables[name].get(race, Counter()).values())
        for race in now["fct_laps"].keys() | now["fct_results"].keys():
            if any(now[name].get(race) != before[name].get(race) for name in ("fct_laps", "fct_results")):
                yield (start, *race, *[size(now, n, race) - size(before, n, race) for n in ("stg_laps", "stg_results")],
                       *[size(now, n, race) for n in ("fct_laps", "fct_results")])
        before = now


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_end_like_a_full_build(spark, data_root, folder):
    landing, root = os.path.join(data_root, folder), fresh_dir(spark, "standing-test")
    changes = rows_of_spark(incremental_refresh(spark, landing, root))
    assert_same_rows(changes, list(_expected(landing)))
    warehouse, con = StandingWarehouse(spark, root), duck(landing)
    for name in MODEL_NAMES:
        found = con.execute(sql.statement(name))
        assert_same_rows(rows_of_spark(warehouse.model(name).select(*[c[0] for c in found.description])), rows_of_duck(con, sql.statement(name)))
    again = load_and_update(warehouse, landed_laps(spark, landing), landed_results(spark, landing))
    assert again.isEmpty()


def test_a_stopped_update_is_made_up_for(spark, small_dir, monkeypatch):
    laps, results = landed_laps(spark, small_dir), landed_results(spark, small_dir)
    year = laps.agg(F.max("year")).first()[0]
    laps, results = laps.where(F.col("year") == year), results.where(F.col("year") == year)
    warehouse = StandingWarehouse(spark, fresh_dir(spark, "standing-test"))

    def stop(*args):
        raise Interrupted("before the reports")
    with monkeypatch.context() as patch:
        patch.setattr(incremental.StandingWarehouse, "write_races", stop)
        with pytest.raises(Interrupted):
            load_and_update(warehouse, laps, results)
    races = laps.select("year", "event_id").union(results.select("year", "event_id")).distinct().count()
    assert load_and_update(warehouse, laps, results).count() == races
    assert warehouse.model("fct_results").count() > 0 and update_models(warehouse).isEmpty()


def test_each_half_year_reads_only_its_own_files(spark, small_dir, monkeypatch):
    files = []

    def read(standing, laps, results):
        files.append({row[0] for row in laps.select(F.input_file_name()).distinct().collect()})
        return spark.createDataFrame([], incremental.CHANGE_SCHEMA)
    monkeypatch.setattr(incremental, "load_and_update", read)
    incremental_refresh(spark, small_dir)
    assert len(files) > 1 and sum(map(len, files)) == len(set().union(*files))
