"""Checks on the values of staged laps and results, counted by season.

Keys can be right while the values are not: laps missing, clocks running
backwards, unknown codes, two cars in one place. A NULL never fails.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.models import models
from pitwall.schemas import ENTRY, RACE

COMPOUNDS = ["SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET", "TEST_UNKNOWN", "UNKNOWN"]
COMPOUNDS_OF_2018 = ["HYPERSOFT", "ULTRASOFT", "SUPERSOFT"]
SECTOR_TOLERANCE_SECONDS = 0.0015


def _does_not_rise(column: str, group: list[str]) -> Column:
    """Whether a lower lap number of the group has a value as high."""
    earlier = Window.partitionBy(*group).orderBy("lap_number").rangeBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.max(column).over(earlier) >= F.col(column), F.lit(False))


def _per_year(rows: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per season and check: how many ``rows`` there are, and how many fail."""
    failures = F.array(*[F.struct(F.lit(name).alias("check_name"), F.count_if(fails).alias("failures")) for name, fails in checks.items()])
    return rows.groupBy("year").agg(F.count("*").alias("checked"), failures.alias("checks")).select("year", "checked", F.inline("checks")).select("year", "check_name", "checked", "failures")


def check_values(stg_laps: DataFrame, stg_results: DataFrame) -> DataFrame:
    """Checked and failing entries, stints, laps and races of each season."""
    sectors = F.col("sector_1_time_seconds") + F.col("sector_2_time_seconds") + F.col("sector_3_time_seconds")
    known = F.col("compound").isin(COMPOUNDS) | ((F.col("year") == 2018) & F.col("compound").isin(COMPOUNDS_OF_2018))
    laps = _per_year(stg_laps, {"compound_code": ~known, "status_code": F.col("track_status_concat").rlike("[^1-7]"),
                                "sector_sum": F.abs(sectors - F.col("lap_time_seconds")) > SECTOR_TOLERANCE_SECONDS})
    stint = [*ENTRY, "stint_nr"]
    ordered = stg_laps.where("driver_number IS NOT NULL").select(
        *stint, "lap_number", "compound", _does_not_rise("total_session_time_seconds", ENTRY).alias("clock_stops"), _does_not_rise("tyre_life_in_laps", stint).alias("age_stops"))
    stints = ordered.groupBy(*stint).agg(F.bool_or("age_stops").alias("age_stops"), (F.min("compound") != F.max("compound")).alias("mixed"))
    counted = F.when(F.col("lap_number") >= 1, F.col("lap_number"))
    entries = ordered.groupBy(*ENTRY).agg(F.bool_or("clock_stops").alias("clock_stops"), (F.count_distinct(counted) < F.max(counted)).alias("gaps"))
    places = stg_results.groupBy(*RACE, "finishing_position").agg(
        (F.col("finishing_position").isNotNull() & (F.min("driver_number") != F.max("driver_number"))).alias("shared"))
    races = places.groupBy(*RACE).agg(F.bool_or("shared").alias("shared"))
    parts = [laps, _per_year(stints, {"tyre_age": F.col("age_stops"), "stint_compound": F.col("mixed")}),
             _per_year(entries, {"clock_order": F.col("clock_stops"), "lap_sequence": F.col("gaps")}), _per_year(races, {"finishing_place": F.col("shared")})]
    return reduce(DataFrame.union, parts)


def value_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Value checks on all staged laps and results."""
    ms = models(spark, root)
    return check_values(ms.stg_laps, ms.stg_results)
