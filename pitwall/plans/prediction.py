"""Learned models: whether a result scores points, and what drives lap time.

Both are fitted with Spark ML, whose estimators aggregate sufficient
statistics across executors, so training data never passes through the
driver. Features are built with DataFrame expressions and windows bounded by
a race or an entry.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.analysis import results_collapsed
from pitwall.plans.models import models

TRAIN_YEARS = (2018, 2022)
SCORE_YEAR = 2023
WORST_GRID = 99.0


# Points finish -------------------------------------------------------------------

def result_examples(pace: DataFrame) -> DataFrame:
    """One example per result: grid, pace and pit figures, and the label.

    Clean-lap time is taken relative to the race's mean, so tracks of different
    length compare. Missing values are filled and flagged. A grid slot of 0
    (pit-lane start or no start) or a missing one counts as the worst slot.
    """
    r = results_collapsed(pace)
    race = Window.partitionBy("year", "event_id_within_year")
    grid = F.when(F.col("grid_position").isNull() | (F.col("grid_position") <= 0), F.lit(WORST_GRID)) \
        .otherwise(F.col("grid_position").cast("double"))
    rel_pace = F.col("clear_lap_time") - F.avg("clear_lap_time").over(race)

    def filled(c, default=0.0):
        return F.coalesce(c.cast("double"), F.lit(default))

    return r.select(
        "result_id", "year", "event_id_within_year", "driver_number",
        (F.col("points") > 0).alias("scored_points"),
        grid.alias("grid"),
        filled(F.col("degradation")).alias("degradation"),
        F.col("degradation").isNull().cast("double").alias("no_degradation"),
        filled(rel_pace).alias("relative_pace"),
        rel_pace.isNull().cast("double").alias("no_pace"),
        filled(F.col("number_of_valid_pit_events")).alias("valid_stops"),
        F.col("number_of_valid_pit_events").isNull().cast("double").alias("no_pit_laps"),
        filled(F.col("total_valid_pit_length_seconds")).alias("pit_seconds"),
    )


FULL_FEATURES = ["grid", "degradation", "no_degradation", "relative_pace", "no_pace",
                 "valid_stops", "no_pit_laps", "pit_seconds"]
GRID_FEATURES = ["grid"]


def _classifier(features: list[str]) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ])


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("scored_points").isNotNull()).withColumn(
        "label", F.col("scored_points").cast("double"))


def area_under_roc(scored: DataFrame, score: str = "points_probability", label: str = "label") -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(score, F.col(score).cast("double")))


def choose_features(train: DataFrame) -> list[str]:
    """Pick the full feature set or grid alone by AUC on the last training
    season, fitted on the seasons before it."""
    last = train.agg(F.max("year")).first()[0]
    fit_part, check_part = train.where(F.col("year") < last), train.where(F.col("year") == last)
    if fit_part.limit(1).count() == 0 or check_part.select("label").distinct().count() < 2:
        return FULL_FEATURES
    scores = {}
    for name, feats in (("full", FULL_FEATURES), ("grid", GRID_FEATURES)):
        scored = _probability(_classifier(feats).fit(fit_part).transform(check_part))
        scores[name] = area_under_roc(scored)
    return FULL_FEATURES if scores["full"] >= scores["grid"] else GRID_FEATURES


def _probability(pred: DataFrame) -> DataFrame:
    return pred.withColumn("points_probability", vector_to_array("probability")[1])


def points_finish_of(pace: DataFrame, train_years=TRAIN_YEARS, score_year=SCORE_YEAR) -> DataFrame:
    """Probability of scoring points for each entry of ``score_year``, learned
    on ``train_years``."""
    # One row per result: small, and read by every fit below, so it is
    # computed once and its lineage cut with a reliable checkpoint.
    examples = result_examples(pace).checkpoint(eager=True)
    train = _labelled(examples.where(F.col("year").between(*train_years)))
    features = choose_features(train)
    model = _classifier(features).fit(train)
    scored = _probability(model.transform(examples.where(F.col("year") == score_year)))
    return scored.groupBy("year", "event_id_within_year", "driver_number").agg(
        F.max("points_probability").alias("points_probability"),
        F.max("scored_points").alias("scored_points"),
    )


def points_finish_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn from pace, pit and grid figures whether a result scores points,
    trained on 2018-2022 and scored on 2023."""
    return points_finish_of(models(spark, root).rpt_race_result_vs_pace)


# Lap time --------------------------------------------------------------------------

STATUS_TERMS = {
    "yellow_flag": "2",
    "safety_car": "4",
    "red_flag": "5",
    "virtual_safety_car": "6",
    "vsc_ending": "7",
}


def lap_time_design(stg: DataFrame, compounds: list[str]) -> DataFrame:
    """Timed racing laps with fixed-effect (within-entry demeaned) features.

    Subtracting each entry's mean from the lap time and from every feature
    removes the car, driver and track level, so the fit needs no per-race
    columns and its size does not grow with the number of races.
    """
    laps = stg.where(
        F.col("lap_time_seconds").isNotNull() & F.col("tyre_life_in_laps").isNotNull()
        & F.col("lap_number").isNotNull()
        & F.col("pit_in_time_seconds").isNull() & F.col("pit_out_time_seconds").isNull()
        & ~F.coalesce(F.col("is_fastf1_generated"), F.lit(False))
    )
    status = F.coalesce(F.col("track_status_concat"), F.lit(""))
    raw = {
        "lap_number": F.col("lap_number").cast("double"),
        **{f"{name}": (F.instr(status, code) > 0).cast("double") for name, code in STATUS_TERMS.items()},
    }
    for c in compounds:
        on = (F.col("compound") == F.lit(c)).cast("double")
        raw[f"compound:{c}"] = F.coalesce(on, F.lit(0.0))
        raw[f"tyre_age:{c}"] = F.coalesce(on, F.lit(0.0)) * F.col("tyre_life_in_laps").cast("double")
    entry = Window.partitionBy("year", "event_id_within_year", "driver_number")
    cols = [(F.col("lap_time_seconds") - F.avg("lap_time_seconds").over(entry)).alias("label")]
    cols += [(expr - F.avg(expr).over(entry)).alias(name) for name, expr in raw.items()]
    return laps.select(*cols), list(raw)


def lap_time_fit(stg: DataFrame) -> DataFrame:
    """Coefficients of lap time on tyre age by compound, lap number (fuel load)
    and track status, fitted within entries.

    One row per term: ``tyre_age:<compound>`` is the degradation in seconds per
    lap of tyre age on that compound, ``lap_number`` the change per lap as fuel
    burns off, and each status term the time lost on a lap under it.
    """
    compounds = sorted(r[0] for r in stg.select("compound").where(F.col("compound").isNotNull())
                       .distinct().collect())
    design, terms = lap_time_design(stg, compounds)
    assembled = VectorAssembler(inputCols=terms, outputCol="features").transform(design)
    model = LinearRegression(featuresCol="features", labelCol="label", fitIntercept=False,
                             solver="normal", regParam=1e-6).fit(assembled)
    laps = design.count()
    spark = stg.sparkSession
    rows = [(t, float(c), laps) for t, c in zip(terms, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double, laps long")


FIT_COLUMNS = [
    "year", "event_id_within_year", "driver_number", "lap_number", "lap_time_seconds",
    "tyre_life_in_laps", "compound", "track_status_concat", "pit_in_time_seconds",
    "pit_out_time_seconds", "is_fastf1_generated",
]


def lap_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit lap time against tyre age by compound, lap number and track status,
    free of each car's and track's level.

    The fit reads the staged laps several times (compound list, fit, count),
    so the columns it uses are checkpointed once instead of repeating the
    first-load shuffle for every pass.
    """
    stg = models(spark, root).stg_laps.select(*FIT_COLUMNS).checkpoint(eager=True)
    return lap_time_fit(stg)
