"""Physical plans: no Python in the hot path, no cartesian products, one lap
shuffle for the reports, and season filters that reach the scan."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from pitwall.plans import analysis, audits, models
from pitwall.plans.loads import keyed_laps
from pitwall.sources.landing import landed_laps


def plan_text(df, spark, adaptive=False) -> str:
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", str(adaptive).lower())
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", [
    models.rpt_race_result_vs_pace, models.fct_results, analysis.driver_season_summary,
    analysis.stint_degradation_slope, analysis.fastest_laps_per_race, audits.late_corrections,
    audits.landing_batch_audit, analysis.pace_by_finish,
])
def test_no_python_or_cartesian(spark, small_dir, job):
    text = plan_text(job(spark, small_dir), spark)
    for bad in FORBIDDEN:
        assert bad not in text, f"{bad} in {job.__name__}"


def test_reports_shuffle_laps_once(spark, small_dir):
    text = plan_text(models.rpt_race_result_vs_pace(spark, small_dir), spark)
    lap_shuffles = [ln for ln in text.splitlines() if "REPARTITION_BY_COL" in ln and "Arguments" in ln]
    assert len(lap_shuffles) == 1
    assert "ReusedExchange" in text


def test_top_laps_limit_before_shuffle(spark, small_dir):
    text = plan_text(analysis.fastest_laps_per_race(spark, small_dir), spark)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_season_filter_reaches_scan(spark, small_dir):
    df = keyed_laps(landed_laps(spark, small_dir)).where(F.col("year") == 2023)
    text = plan_text(df, spark)
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2023)]" in text
