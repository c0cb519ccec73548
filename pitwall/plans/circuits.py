"""Pace, stops and neutralised laps by circuit, from a stored table of races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.values import sanitize_event_name
from pitwall.plans.field import has_status
from pitwall.plans.models import Models, models
from pitwall.schemas import RACE
from pitwall.sources.landing import calendar
from pitwall.sources.storage import fresh_dir, write_table

CIRCUIT = ["country", "location"]


def race_dimension(cal: DataFrame) -> DataFrame:
    """Name, circuit and date of every race of the calendar; testing events are none."""
    return cal.where(~F.col("EventFormat").eqNullSafe("testing")).select(
        "year", F.col("RoundNumber").alias("event_id_within_year"), sanitize_event_name(F.col("EventName")).alias("event_name"),
        F.trim("Country").alias("country"), F.trim("Location").alias("location"), F.col("EventDate").cast("date").alias("event_date"))


def by_circuit(ms: Models, races: DataFrame) -> DataFrame:
    """Figures of each circuit over all its races; a race listed at several circuits counts for each.

    Every report is summed up by race first, so only races meet the calendar.
    """
    laps = ms.stg_laps.groupBy(*RACE).agg(F.count("*").alias("laps"), F.count_if(has_status("456")).alias("neutralised_laps"))
    stops = (ms.rpt_pit_efficiency.where("is_valid_pit_efficiency_event").groupBy(*RACE)
             .agg(F.count("*").alias("valid_stops"), F.sum("pit_length_seconds").alias("pit_seconds")))
    clean = ms.rpt_tyre_degradation.groupBy(*RACE).agg(F.count("*").alias("clean_laps"), F.sum("slowed_down_by_seconds").alias("slowdown_seconds"))
    totals = (laps.join(stops, RACE, "left").join(clean, RACE, "left").join(races.select(*RACE, *CIRCUIT).distinct(), RACE)
              .groupBy(*CIRCUIT).agg(F.count("*").alias("races"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("laps", "neutralised_laps", "valid_stops", "clean_laps")],
                                     F.sum("pit_seconds").alias("pit_seconds"), F.sum("slowdown_seconds").alias("slowdown_seconds")))
    return totals.select(*CIRCUIT, "races", "laps", "neutralised_laps", "valid_stops", F.try_divide("pit_seconds", "valid_stops").alias("avg_pit_seconds"),
                         "clean_laps", F.try_divide("slowdown_seconds", "clean_laps").alias("avg_slowdown_seconds"))


def circuit_report(spark: SparkSession, root: str) -> DataFrame:
    """Store the table of races and report every circuit with staged laps."""
    path = f"{fresh_dir(spark, 'races')}/dim_races"
    write_table(race_dimension(calendar(spark, root)), path)
    return by_circuit(models(spark, root), spark.read.parquet(path))
