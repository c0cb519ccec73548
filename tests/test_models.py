"""The nine models against their SQL statements on the landed test tables."""

import os

import pytest

from pitwall import sql
from pitwall.plans import models as m
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

MODELS = [
    "stg_laps", "stg_results", "int_track_status", "dim_season_drivers_teams",
    "fct_laps", "fct_results", "rpt_tyre_degradation", "rpt_pit_efficiency",
    "rpt_race_result_vs_pace",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_sql(spark, landing, name):
    df = getattr(m, name)(spark, landing)
    con = duck(landing)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql.statement(name)))


def test_model_columns(spark, small_dir):
    ms = m.models(spark, small_dir)
    assert len(ms.stg_laps.columns) == 32
    assert len(ms.stg_results.columns) == 24
    assert len(ms.int_track_status.columns) == 9
    assert len(ms.dim_season_drivers_teams.columns) == 14
    assert len(ms.fct_laps.columns) == 32
    assert len(ms.fct_results.columns) == 19
    assert len(ms.rpt_tyre_degradation.columns) == 14
    assert len(ms.rpt_pit_efficiency.columns) == 17
    assert len(ms.rpt_race_result_vs_pace.columns) == 22
