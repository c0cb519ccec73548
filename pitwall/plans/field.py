"""Cars of one race set against each other: order, traffic, neutralised periods and time lost.

Everything is joined or ordered within a race, which is bounded by its laps and
cars, never by the number of races.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.models import models
from pitwall.plans.stops import single_laps
from pitwall.schemas import ENTRY, RACE

# Status codes that tell each kind of neutralised period.
NEUTRALISED = {"safety_car": "4", "red_flag": "5", "virtual_safety_car": "67"}
SAME_PERIOD_SECONDS = 0.0015  # cars' clocks are kept to a millisecond
CHANGES = ["track_gains", "track_losses", "stop_gains", "stop_losses", "retirement_gains"]


def has_status(codes: str, status: str = "track_status_concat") -> Column:
    """Whether the lap saw any of the one-character status codes."""
    return F.col(status).rlike(f"[{codes}]")


def place_changes(stg_laps: DataFrame) -> DataFrame:
    """Places that each entry gained and lost on track, by stops, and by retirements ahead.

    Every two cars of a race are followed over the laps that give both a
    different place. A change of order counts as a stop's if either car was in
    the pits since the lap before. A car that was behind and went on for longer
    gains by the other's retirement.
    """
    laps = single_laps(stg_laps)
    car = Window.partitionBy(*ENTRY)
    pitted = F.when(F.col("pit_in_time_seconds").isNotNull() | F.col("pit_out_time_seconds").isNotNull(), F.col("lap_number"))
    laps = laps.select(*ENTRY, "lap_number", F.col("lap_end_position").alias("place"), F.max("lap_number").over(car).alias("last_lap"),
                       F.max(pitted).over(car.orderBy("lap_number")).alias("last_pit")).where("place IS NOT NULL")
    x, y = laps.alias("x"), laps.alias("y")
    met = (x.join(y, [*RACE, "lap_number"]).where("x.driver_number < y.driver_number AND x.place != y.place")
           .select(*RACE, "lap_number", F.col("x.driver_number").alias("one"), F.col("y.driver_number").alias("other"),
                   F.expr("x.place < y.place").alias("one_leads"), F.greatest("x.last_pit", "y.last_pit").alias("last_pit"),
                   F.expr("x.last_lap - y.last_lap").alias("outlasts")))
    pair = Window.partitionBy(*RACE, "one", "other").orderBy("lap_number")
    followed = met.withColumns({"led": F.lag("one_leads").over(pair), "since": F.lag("lap_number").over(pair),
                                "is_last": F.lead("lap_number").over(pair).isNull()})
    ahead, behind = F.when(F.col("one_leads"), F.col("one")).otherwise(F.col("other")), F.when(F.col("one_leads"), F.col("other")).otherwise(F.col("one"))
    stop = F.coalesce(F.col("last_pit") > F.col("since"), F.lit(False))
    changed = F.col("one_leads") != F.col("led")
    outlasted = F.col("is_last") & F.when(F.col("one_leads"), F.col("outlasts") < 0).otherwise(F.col("outlasts") > 0)

    def event(happened: Column, driver: Column, kind: Column) -> Column:
        return F.when(happened, F.struct(driver.alias("driver_number"), kind.alias("kind")))
    events = F.array_compact(F.array(
        event(changed, ahead, F.when(stop, "stop_gains").otherwise("track_gains")),
        event(changed, behind, F.when(stop, "stop_losses").otherwise("track_losses")),
        event(outlasted, behind, F.lit("retirement_gains"))))
    counted = followed.select(*RACE, F.inline(events)).groupBy(*ENTRY).agg(*[F.count_if(F.col("kind") == c).alias(c) for c in CHANGES])
    entries = stg_laps.where("driver_number IS NOT NULL").select(*ENTRY).distinct()
    return entries.join(counted, ENTRY, "left").select(*ENTRY, *[F.coalesce(c, F.lit(0)).alias(c) for c in CHANGES])


def _other_car(moment: Column) -> Column:
    """The first car of a moment that is not the row's own."""
    return F.get(F.filter(moment["cars"], lambda car: car != F.col("driver_number")), F.lit(0))


def traffic(stg_laps: DataFrame) -> DataFrame:
    """Per lap, the car that crossed the line last before it, and the gap.

    Lap ends are put in order once per race. Where only the lap's own car ended
    laps for a while, the moment before that run gives the car ahead.
    """
    ends = (single_laps(stg_laps).where("total_session_time_seconds IS NOT NULL AND pit_in_time_seconds IS NULL")
            .select(*ENTRY, "lap_number", F.col("total_session_time_seconds").alias("clock")).repartition(*RACE))
    laps = F.collect_list(F.struct("driver_number", "lap_number"))
    moments = ends.groupBy(*RACE, "clock").agg(laps.alias("laps"), F.sort_array(F.collect_set("driver_number")).alias("cars"))
    race = Window.partitionBy(*RACE).orderBy("clock")
    before = F.lag(F.struct("clock", "cars")).over(race)
    ordered = moments.withColumns({"before": before, "same_car": (F.size("cars") == 1) & F.coalesce(F.lag("cars").over(race) == F.col("cars"), F.lit(False))})
    run = F.last(F.when(~F.col("same_car"), F.col("before")), ignorenulls=True).over(race)
    found = (ordered.withColumn("before_run", run).withColumn("earlier", F.lag("before_run").over(race))
             .select(*RACE, "clock", "before", "earlier", F.inline("laps")))
    near, far = _other_car(F.col("before")), _other_car(F.col("earlier"))
    clock = F.when(near.isNotNull(), F.col("before.clock")).when(far.isNotNull(), F.col("earlier.clock"))
    return found.select(*ENTRY, "lap_number", F.coalesce(near, far).alias("ahead_driver_number"), (F.col("clock") - clock).alias("gap_seconds"))


def periods(stg_laps: DataFrame) -> DataFrame:
    """When each safety car, virtual safety car and red flag period began and ended, to a lap.

    Laps of all cars that saw the status are merged where they overlap or touch.
    """
    kinds = F.array_compact(F.array(*[F.when(has_status(codes), F.lit(kind)) for kind, codes in NEUTRALISED.items()]))
    spans = (stg_laps.select(*ENTRY, F.col("lap_start_time_seconds").alias("start"), F.col("total_session_time_seconds").alias("end"), F.explode(kinds).alias("kind"))
             .where("start <= end"))
    order = Window.partitionBy(*RACE, "kind").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") - reached > SAME_PERIOD_SECONDS, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("long")).withColumn("period_nr", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*RACE, "kind", "period_nr").agg(
        F.min("start").alias("start_seconds"), F.max("end").alias("end_seconds"), F.count_distinct("driver_number").alias("cars"))


def time_lost(stg_laps: DataFrame, stg_results: DataFrame) -> DataFrame:
    """Where each entry lost its time to the race's winner, lap by lap."""
    measures = ["lap_time_seconds", "pit_in_time_seconds", "pit_out_time_seconds", "track_status_concat", "tyre_life_in_laps"]
    laps = single_laps(stg_laps, measures).where("lap_time_seconds IS NOT NULL").withColumn(
        "in_pits", F.col("pit_in_time_seconds").isNotNull() | F.col("pit_out_time_seconds").isNotNull())
    winners = stg_results.where("finishing_position = 1").groupBy(*RACE).agg(F.min("driver_number").alias("winner"))
    own = laps.join(winners, RACE)
    best = own.where("driver_number = winner").select(*RACE, "lap_number", *[F.col(c).alias(f"best_{c}") for c in ("lap_time_seconds", "in_pits", "track_status_concat", "tyre_life_in_laps")])
    codes = "".join(NEUTRALISED.values())
    cause = (F.when(F.col("in_pits") | F.col("best_in_pits"), "stop_seconds")
             .when(has_status(codes) | has_status(codes, "best_track_status_concat"), "neutralised_seconds")
             .when(F.col("tyre_life_in_laps") > F.col("best_tyre_life_in_laps"), "older_tyre_seconds").otherwise("other_seconds"))
    loss = F.col("lap_time_seconds") - F.col("best_lap_time_seconds")
    compared = own.where("driver_number != winner").join(best, [*RACE, "lap_number"]).select(*ENTRY, loss.alias("loss"), cause.alias("cause"))
    parts = [F.coalesce(F.sum(F.when(F.col("cause") == c, F.col("loss"))), F.lit(0.0)).alias(c)
             for c in ("stop_seconds", "neutralised_seconds", "older_tyre_seconds", "other_seconds")]
    return compared.groupBy(*ENTRY).agg(F.count("*").alias("compared_laps"), F.sum("loss").alias("lost_seconds"), *parts)


# Jobs of (spark, landing root) ----------------------------------------------------------

def place_changes_by_cause(spark: SparkSession, root: str) -> DataFrame:
    """Places gained and lost on track, through stops and through retirements."""
    return place_changes(models(spark, root).stg_laps)


def laps_in_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per lap, the car ahead on track, lapped cars included, and the gap to it."""
    return traffic(models(spark, root).stg_laps)


def neutralised_periods(spark: SparkSession, root: str) -> DataFrame:
    """Safety car, virtual safety car and red flag periods of each race."""
    return periods(models(spark, root).stg_laps)


def time_lost_to_winner(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's time lost to the winner by stops, neutralised laps, older tyres and the rest."""
    ms = models(spark, root)
    return time_lost(ms.stg_laps, ms.stg_results)
