"""The three reports: tyre degradation, pit efficiency and results against pace.

Both lap reports filter first and then look one row back within an ordered
entry, so "previous" means the previous surviving row. The windows partition
by entry (and stint), which is one car in one race and so is bounded by race
length, never by data size. When the laps arrive hash-partitioned by entry,
the windows and the per-entry aggregates run without another shuffle.

Ties on lap number (exact repeats, or a lap joined to two dimension rows) are
ordered by the lap's own values and its dimension key, so every run and any
SQL engine with the same ordering give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.values import RED_FLAG, final_status
from pitwall.plans.staging import ENTRY_CAR
from pitwall.schemas import ENTRY

TYRE_COLUMNS = [
    "lap_id", "year", "event_id_within_year", "driver_number", "season_driver_team_key",
    "lap_number", "stint_nr", "lap_time_seconds", "lagged_lap_time", "compound",
    "tyre_life_in_laps", "lagged_tyre_age", "slowed_down_by_seconds", "event_name",
]

PIT_COLUMNS = [
    "lap_id", "year", "event_id_within_year", "driver_number", "season_driver_team_key",
    "track_status_concat", "lap_number", "stint_nr", "lap_time_seconds",
    "pit_in_time_seconds", "previous_pit_in_time_seconds",
    "previous_lap_final_track_status", "pit_length_seconds",
    "is_valid_pit_efficiency_event", "pit_out_time_seconds", "compound", "tyre_life_in_laps",
]

PACE_COLUMNS = [
    "result_id", "year", "event_id_within_year", "event_name", "season_driver_team_key",
    "driver_number", "finishing_position", "classified_position", "grid_position", "points",
    "completed_laps", "gap_or_total_driver_race_time_seconds", "race_status", "compound",
    "number_of_clear_laps_used", "avg_clear_lap_time_seconds", "avg_lap_degradation_seconds",
    "max_lap_degradation_seconds", "number_of_valid_pit_events",
    "avg_valid_pit_length_seconds", "max_valid_pit_length_seconds",
    "total_valid_pit_length_seconds",
]

PIT_LIMIT_SECONDS = 60.0


def _entry_keys(df: DataFrame) -> list[str]:
    return ENTRY + ([ENTRY_CAR] if ENTRY_CAR in df.columns else [])


def clean_laps(fct_laps: DataFrame) -> DataFrame:
    """Laps run wholly under a clear track, with no pit entry or exit, and with
    both a lap time and a tyre life."""
    return fct_laps.where(
        (F.col("is_only_clear_track") == F.lit(True))
        & F.col("pit_in_time_seconds").isNull()
        & F.col("pit_out_time_seconds").isNull()
        & F.col("lap_time_seconds").isNotNull()
        & F.col("tyre_life_in_laps").isNotNull()
    )


def pit_laps(fct_laps: DataFrame) -> DataFrame:
    """Laps with a pit-in or a pit-out time."""
    return fct_laps.where(F.col("pit_in_time_seconds").isNotNull() | F.col("pit_out_time_seconds").isNotNull())


def race_event_names(fct_results: DataFrame) -> DataFrame:
    """Distinct (year, event, event name) of the results."""
    return fct_results.select("year", "event_id_within_year", "event_name").distinct()


def tyre_degradation(fct_laps: DataFrame, fct_results: DataFrame) -> DataFrame:
    """Lap-to-lap time change between consecutive clean laps on the same tyre set.

    Within an entry and stint, each clean lap is paired with the previous clean
    lap; the pair is kept only when the tyre life grew by exactly one, so a lap
    after a filtered-out lap or a change to a used set drops out. A positive
    ``slowed_down_by_seconds`` means the lap was slower.
    """
    clean = clean_laps(fct_laps)
    w = Window.partitionBy(*_entry_keys(clean), "stint_nr").orderBy(
        F.col("lap_number").asc_nulls_first(),
        F.col("lap_time_seconds").asc_nulls_first(),
        F.col("tyre_life_in_laps").asc_nulls_first(),
        F.col("season_driver_team_key").asc_nulls_first(),
        F.col("compound").asc_nulls_first(),
        F.col("lap_id").asc_nulls_first(),
    )
    lagged = clean.select(
        "*",
        F.lag("lap_time_seconds").over(w).alias("lagged_lap_time"),
        F.lag("tyre_life_in_laps").over(w).alias("lagged_tyre_age"),
    ).where(F.col("tyre_life_in_laps") == F.col("lagged_tyre_age") + F.lit(1))
    measured = lagged.withColumn(
        "slowed_down_by_seconds", F.col("lap_time_seconds") - F.col("lagged_lap_time")
    )
    named = measured.join(race_event_names(fct_results), ["year", "event_id_within_year"], "left")
    extra = [ENTRY_CAR] if ENTRY_CAR in named.columns else []
    return named.select(*TYRE_COLUMNS, *extra)


def pit_efficiency(fct_laps: DataFrame, max_seconds: float = PIT_LIMIT_SECONDS) -> DataFrame:
    """Each pit lap with the pit-in time and final status of the entry's
    previous pit lap, the length between that pit-in and this lap's pit-out,
    and whether the stop counts.

    A stop counts when the previous lap did not end under a red flag (a NULL
    status does not count) and its length is present and below
    ``max_seconds``; exactly the limit does not count, a negative length does.
    Laps that do not count stay in the report with the flag false.
    """
    pits = pit_laps(fct_laps)
    w = Window.partitionBy(*_entry_keys(pits)).orderBy(
        F.col("lap_number").asc_nulls_first(),
        F.col("pit_in_time_seconds").asc_nulls_first(),
        F.col("pit_out_time_seconds").asc_nulls_first(),
        F.col("track_status_concat").asc_nulls_first(),
        F.col("season_driver_team_key").asc_nulls_first(),
        F.col("stint_nr").asc_nulls_first(),
        F.col("lap_time_seconds").asc_nulls_first(),
        F.col("compound").asc_nulls_first(),
        F.col("tyre_life_in_laps").asc_nulls_first(),
        F.col("lap_id").asc_nulls_first(),
    )
    prev_in = F.lag("pit_in_time_seconds").over(w)
    prev_status = final_status(F.lag("track_status_concat").over(w))
    lagged = pits.select(
        "*",
        prev_in.alias("previous_pit_in_time_seconds"),
        prev_status.alias("previous_lap_final_track_status"),
    )
    length = F.col("pit_out_time_seconds") - F.col("previous_pit_in_time_seconds")
    valid = F.coalesce(
        (F.col("previous_lap_final_track_status") != F.lit(RED_FLAG))
        & length.isNotNull()
        & (length < F.lit(float(max_seconds))),
        F.lit(False),
    )
    out = lagged.withColumns({"pit_length_seconds": length, "is_valid_pit_efficiency_event": valid})
    extra = [ENTRY_CAR] if ENTRY_CAR in out.columns else []
    return out.select(*PIT_COLUMNS, *extra)


def pace_by_compound(tyre: DataFrame) -> DataFrame:
    """Per entry and compound (NULL a group): clean laps used, mean lap time,
    mean and maximum slowdown."""
    return tyre.groupBy(*_entry_keys(tyre), "compound").agg(
        F.count(F.lit(1)).alias("number_of_clear_laps_used"),
        F.avg("lap_time_seconds").alias("avg_clear_lap_time_seconds"),
        F.avg("slowed_down_by_seconds").alias("avg_lap_degradation_seconds"),
        F.max("slowed_down_by_seconds").alias("max_lap_degradation_seconds"),
    ).select(*ENTRY, "compound", "number_of_clear_laps_used", "avg_clear_lap_time_seconds",
             "avg_lap_degradation_seconds", "max_lap_degradation_seconds")


def pit_summary(pit: DataFrame) -> DataFrame:
    """Per entry with a pit lap: count of valid stops (0 when none is valid)
    and the mean, maximum and total valid length (NULL when none is valid)."""
    valid_len = F.when(F.col("is_valid_pit_efficiency_event"), F.col("pit_length_seconds"))
    return pit.groupBy(*_entry_keys(pit)).agg(
        F.count_if(F.col("is_valid_pit_efficiency_event")).alias("number_of_valid_pit_events"),
        F.avg(valid_len).alias("avg_valid_pit_length_seconds"),
        F.max(valid_len).alias("max_valid_pit_length_seconds"),
        F.sum(valid_len).alias("total_valid_pit_length_seconds"),
    ).select(*ENTRY, "number_of_valid_pit_events", "avg_valid_pit_length_seconds",
             "max_valid_pit_length_seconds", "total_valid_pit_length_seconds")


def result_vs_pace(fct_results: DataFrame, tyre: DataFrame, pit: DataFrame) -> DataFrame:
    """Each result beside its per-compound pace and its whole-race pit figures.

    One row per result and compound it has pace for, or one row with NULL pace.
    Result and pit columns repeat on each compound row, so summing them across
    compounds overcounts. An entry with no pit lap has NULL pit figures; one
    with only invalid pit laps has a count of 0.
    """
    joined = (
        fct_results.join(pace_by_compound(tyre), ENTRY, "left")
        .join(pit_summary(pit), ENTRY, "left")
    )
    return joined.select(*PACE_COLUMNS)
