"""What single pit stops gain and cost, measured on the laps around them.

A stop on lap L is a pit entry on L and a pit exit on L + 1, less than a minute
apart, where L did not end under a red flag. Neighbouring laps are looked up by
lap number in a window over one car in one race, so a missing lap gives NULL
rather than the lap before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.values import final_status
from pitwall.plans.models import models
from pitwall.plans.reports import PIT_LIMIT_SECONDS, RED_FLAG
from pitwall.plans.staging import ENTRY_CAR
from pitwall.sources.landing import calendar

RACE = ["year", "event_id_within_year"]
_MEASURES = ["pit_in_time_seconds", "pit_out_time_seconds", "track_status_concat", "lap_time_seconds",
             "lap_end_position", "total_session_time_seconds", "compound"]


def _car(laps: DataFrame) -> list[str]:
    return RACE + [ENTRY_CAR if ENTRY_CAR in laps.columns else "driver_number"]


def single_laps(stg_laps: DataFrame, measures: list[str] = _MEASURES) -> DataFrame:
    """One row per car and lap number: the smallest non-NULL value of each
    of ``measures`` among repeats. Laps without a car number are left out.

    Laps that come with their entry's partitioning column are grouped by it, in
    the order that the first-load window left them in, so they are sorted once."""
    car = _car(stg_laps)
    laps = (stg_laps.where(F.col("driver_number").isNotNull()).groupBy(*car, "lap_number")
            .agg(*[F.min(c).alias(c) for c in measures]))
    return laps.withColumn("driver_number", F.col(car[-1]))


def _on_lap(laps: DataFrame, column: str, offset: int) -> Column:
    """The car's value ``offset`` laps later; NULL if it has no such lap."""
    return F.first(column).over(Window.partitionBy(*_car(laps)).orderBy("lap_number").rangeBetween(offset, offset))


def _is_stop(laps: DataFrame) -> Column:
    length = _on_lap(laps, "pit_out_time_seconds", 1) - F.col("pit_in_time_seconds")
    return (length < PIT_LIMIT_SECONDS) & F.col("track_status_concat").isNotNull() & ~F.col("track_status_concat").endswith(RED_FLAG)


def undercut_gain_of(stg_laps: DataFrame, cal: DataFrame) -> DataFrame:
    """Per stop, what it gained on the car just ahead that stopped a lap later.

    Places and gap are compared between the lap before the first stop and the
    lap after the second; both are NULL where a value is missing. The calendar
    gives the circuit; an event listed several times counts once.
    """
    laps = single_laps(stg_laps)
    around = {f"{name}_{offset}": _on_lap(laps, column, offset)
              for name, column in (("place", "lap_end_position"), ("clock", "total_session_time_seconds"))
              for offset in (-2, -1, 1, 2)}
    stops = (laps.withColumns({**around, "fitted": _on_lap(laps, "compound", 1), "is_stop": _is_stop(laps)})
             .where("is_stop"))
    ahead = stops.select(*RACE, (F.col("lap_number") - 1).alias("lap_number"), F.col("driver_number").alias("ahead_driver_number"),
                         (F.col("place_-2") + 1).alias("place_-1"), F.col("clock_-2").alias("ahead_clock"),
                         F.col("place_1").alias("ahead_place_after"), F.col("clock_1").alias("ahead_clock_after"))
    circuits = cal.groupBy("year", F.col("RoundNumber").alias("event_id_within_year")).agg(
        F.min(F.trim("Country")).alias("country"), F.min(F.trim("Location")).alias("location"))
    gap_before, gap_after = F.col("clock_-1") - F.col("ahead_clock"), F.col("clock_2") - F.col("ahead_clock_after")
    return (stops.select(*RACE, "driver_number", "lap_number", "fitted", "place_-1", "clock_-1", "place_2", "clock_2")
            .join(ahead, [*RACE, "lap_number", "place_-1"]).join(circuits, RACE, "left")
            .select(*RACE, "driver_number", "lap_number", "ahead_driver_number", "country", "location",
                    F.col("fitted").alias("compound"),
                    (1 - (F.col("place_2") - F.col("ahead_place_after"))).cast("long").alias("places_gained"),
                    (gap_before - gap_after).alias("gap_gained_seconds")))


def safety_car_stop_savings_of(stg_laps: DataFrame) -> DataFrame:
    """Per race, the time lost by stops under a safety car or virtual safety
    car beside that of stops under green.

    A stop loses what its two laps took above the mean of the same two laps
    over the cars that stayed out. Stops that cannot be measured so are left
    out. ``saved_seconds`` is NULL in a race without a green stop.
    """
    laps = single_laps(stg_laps)
    in_pits = F.col("pit_in_time_seconds").isNotNull() | F.col("pit_out_time_seconds").isNotNull()
    laps = laps.withColumn("in_pits", in_pits)
    laps = laps.withColumns({"two_laps": F.col("lap_time_seconds") + _on_lap(laps, "lap_time_seconds", 1),
                             "stayed_out": ~F.col("in_pits") & ~_on_lap(laps, "in_pits", 1), "is_stop": _is_stop(laps)})
    stop = F.struct(final_status(F.col("track_status_concat")).alias("status"), "two_laps")
    stops = (laps.where("stayed_out OR is_stop").groupBy(*RACE, "lap_number")
             .agg(F.avg(F.when(F.col("stayed_out"), F.col("two_laps"))).alias("usual"),
                  F.collect_list(F.when(F.col("is_stop"), stop)).alias("stops"))
             .select(*RACE, "usual", F.inline("stops"))
             .select(*RACE, "status", (F.col("two_laps") - F.col("usual")).alias("loss")).where("loss IS NOT NULL"))

    def under(code: str) -> list[Column]:
        return [F.count_if(F.col("status") == code), F.avg(F.when(F.col("status") == code, F.col("loss")))]

    kinds = {"safety_car": "4", "virtual_safety_car": "6"}
    rows = F.array(*[F.struct(F.lit(kind).alias("stopped_under"), under(code)[0].alias("stops"), under(code)[1].alias("avg_loss_seconds"))
                     for kind, code in kinds.items()])
    races = stops.groupBy(*RACE).agg(rows.alias("kinds"), under("1")[0].alias("green_stops"), under("1")[1].alias("green_avg_loss_seconds"))
    return (races.select(*RACE, F.inline("kinds"), "green_stops", "green_avg_loss_seconds").where("stops > 0")
            .withColumn("saved_seconds", F.col("green_avg_loss_seconds") - F.col("avg_loss_seconds")))


def undercut_gain(spark: SparkSession, root: str) -> DataFrame:
    """Places and time gained by stopping a lap before the car ahead."""
    return undercut_gain_of(models(spark, root).stg_laps_work, calendar(spark, root))


def safety_car_stop_savings(spark: SparkSession, root: str) -> DataFrame:
    """Time saved by stopping under a safety car, per race."""
    return safety_car_stop_savings_of(models(spark, root).stg_laps_work)
