"""Key checks: the report against SQL, and planted defects being found."""

import os

import pytest

from pitwall import sql
from pitwall.operators.quality import (
    CHECKS,
    check_not_null,
    check_relationship,
    check_unique,
)
from pitwall.plans.models import models
from pitwall.plans.quality import checked_models, quality_report
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


def test_declares_25_checks():
    assert len(CHECKS) == 25
    assert len(set(CHECKS)) == 25


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_quality_report_matches_sql(spark, data_root, where):
    landing = os.path.join(data_root, where)
    df = quality_report(spark, landing)
    rows = rows_of_spark(df)
    assert len(rows) == 25
    assert_same_rows(rows, rows_of_duck(duck(landing), sql.statement("quality_report")))


def test_checked_models_hold_the_rows_and_keys_of_the_whole_ones(spark, data_root):
    whole = models(spark, os.path.join(data_root, "odd"))
    checked = checked_models(whole)
    for model in dict.fromkeys(m for m, _, _ in CHECKS):
        keys = list(dict.fromkeys(c for m, c, _ in CHECKS if m == model))
        assert_same_rows(rows_of_spark(checked[model].select(*keys)), rows_of_spark(whole.model(model).select(*keys)))


def test_checks_find_planted_defects(spark):
    # Small made-up key tables: one repeated key, one NULL key, one orphan.
    child = spark.createDataFrame(
        [(1, 10), (1, 10), (2, None), (3, 99)], "id long, season_driver_team_key long")
    parent = spark.createDataFrame([(10,), (11,)], "season_driver_team_key long")
    assert [r.id for r in check_unique(child, "id").collect()] == [1]
    assert check_not_null(child, "season_driver_team_key").count() == 1
    orphans = check_relationship(child, "season_driver_team_key", parent, "season_driver_team_key")
    assert [r.id for r in orphans.collect()] == [3]
