"""Learned models: held-out quality and agreement with a direct solve."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.plans import prediction as p
from pitwall.plans.models import models


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_points_model_beats_grid_baseline(spark, data_root, where):
    root = os.path.join(data_root, where)
    out = p.points_finish_model(spark, root)
    assert out.columns == ["year", "event_id_within_year", "driver_number", "points_probability",
                           "scored_points"]
    rows = out.collect()
    assert rows and all(0.0 <= r.points_probability <= 1.0 for r in rows)
    assert {r.year for r in rows} == {2023}
    labelled = out.where(F.col("scored_points").isNotNull()).withColumn(
        "label", F.col("scored_points").cast("double"))
    model_auc = p.area_under_roc(labelled)
    examples = p.result_examples(models(spark, root).rpt_race_result_vs_pace).where("year = 2023")
    grid = (examples.where(F.col("scored_points").isNotNull())
            .groupBy("year", "event_id_within_year", "driver_number")
            .agg(F.max("grid").alias("grid"), F.max("scored_points").alias("scored_points"))
            .withColumn("label", F.col("scored_points").cast("double"))
            .withColumn("points_probability", -F.col("grid")))
    assert model_auc >= p.area_under_roc(grid) - 0.01


def test_lap_time_fit_equals_least_squares(spark, small_dir):
    stg = models(spark, small_dir).stg_laps
    fit = {r.term: r.coefficient for r in p.lap_time_fit(stg).collect()}
    compounds = sorted(r[0] for r in stg.select("compound").where("compound IS NOT NULL").distinct().collect())
    design, terms = p.lap_time_design(stg, compounds)
    data = np.array([[r[t] for t in ["label"] + terms] for r in design.collect()], dtype=float)
    y, x = data[:, 0], data[:, 1:]
    solved, *_ = np.linalg.lstsq(x, y, rcond=None)
    used = [t for t, col in zip(terms, x.T) if np.abs(col).max() > 0]
    for t, coef in zip(terms, solved):
        if t in used:
            assert fit[t] == pytest.approx(coef, rel=1e-3, abs=1e-3)


def test_lap_time_fit_recovers_planted_degradation(spark):
    # Made-up laps: each car loses 0.08 s per lap of tyre age on SOFT and
    # 0.03 s on HARD, gains 0.05 s per lap of fuel burnt, and 20 s per lap
    # under a safety car; cars and tracks differ by a constant, and cars stop
    # on different laps, some starting on used tyres.
    rng = np.random.default_rng(7)
    rows = []
    for race in range(4):
        for car in range(6):
            base = 80 + race * 7 + car * 0.4
            stop = 12 + 2 * car + race
            used = car % 3
            for lap in range(1, 41):
                compound = "SOFT" if lap <= stop else "HARD"
                age = lap + used if lap <= stop else lap - stop
                status = "4" if lap in (25, 26) else "1"
                t = base + (0.08 if compound == "SOFT" else 0.03) * age - 0.05 * lap
                t += 20.0 * (status == "4") + rng.normal(0, 0.01)
                rows.append((2023, race, str(car), lap, t, age, compound, status))
    df = spark.createDataFrame(rows, "year long, event_id_within_year long, driver_number string, "
                                     "lap_number long, lap_time_seconds double, tyre_life_in_laps long, "
                                     "compound string, track_status_concat string")
    df = df.withColumns({"pit_in_time_seconds": F.lit(None).cast("double"),
                         "pit_out_time_seconds": F.lit(None).cast("double"),
                         "is_fastf1_generated": F.lit(False)})
    fit = {r.term: r.coefficient for r in p.lap_time_fit(df).collect()}
    assert fit["tyre_age:SOFT"] == pytest.approx(0.08, abs=0.01)
    assert fit["tyre_age:HARD"] == pytest.approx(0.03, abs=0.01)
    assert fit["safety_car"] == pytest.approx(20.0, abs=0.1)
