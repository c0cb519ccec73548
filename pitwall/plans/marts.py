"""The season driver-team dimension and the lap and result facts.

The dimension is keyed on (year, car number, team id) but the facts join it on
(year, car number, team name), as the published model does: two team ids that
share a name give a driver's fact rows twice, and a name that is not the
greatest for its id leaves rows without a key. The dimension holds one row per
car number and team in a season, so it stays small as races accumulate;
Spark broadcasts it while its measured size is under the broadcast threshold
and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.keys import fingerprint64, team_key_text
from pitwall.functions.values import digits_to_long
from pitwall.plans.staging import ENTRY_CAR
from pitwall.schemas import DIMENSION_ATTRIBUTES

FACT_LAP_COLUMNS = [
    "lap_id", "year", "event_id_within_year", "driver_number", "season_driver_team_key",
    "track_status_concat", "lap_number", "stint_nr", "total_session_time_seconds",
    "lap_time_seconds", "lap_start_time_seconds", "pit_out_time_seconds",
    "pit_in_time_seconds", "sector_1_time_seconds", "sector_2_time_seconds",
    "sector_3_time_seconds", "time_of_setting_sector_1_time_seconds",
    "time_of_setting_sector_2_time_seconds", "time_of_setting_sector_3_time_seconds",
    "trap_sector_1_speed", "trap_sector_2_speed", "trap_finish_line_speed",
    "trap_high_speed_zone_speed", "lap_end_position", "compound", "tyre_life_in_laps",
    "is_fresh_tyre", "is_personal_best", "is_fastf1_generated", "is_accurate",
    "is_only_clear_track", "loaded_at",
]

FACT_RESULT_COLUMNS = [
    "result_id", "year", "event_id_within_year", "driver_number", "event_name",
    "season_driver_team_key", "finishing_position", "classified_position", "grid_position",
    "gap_or_total_driver_race_time_seconds", "race_status", "points", "completed_laps",
    "has_finishing_position", "has_classified_position_numeric",
    "classified_position_numeric", "not_classified_reason", "has_finished_status",
    "loaded_at",
]

DIM_JOIN = ["year", "driver_number", "team_name"]


def season_drivers_teams(stg_results: DataFrame) -> DataFrame:
    """One row per (year, car number, team id) with the greatest of each attribute.

    Each attribute is maximised on its own, which fills gaps but can mix values
    from several results in one row. NULL is a group value of its own.
    """
    key = fingerprint64(team_key_text(F.col("year"), F.col("driver_number"), F.col("team_id")))
    return (
        stg_results.groupBy("year", "driver_number", "team_id")
        .agg(*[F.max(a).alias(a) for a in DIMENSION_ATTRIBUTES])
        .select(
            key.alias("season_driver_team_key"), "year", "driver_number", "team_id",
            *DIMENSION_ATTRIBUTES,
        )
    )


def _dimension_keys(dim: DataFrame) -> DataFrame:
    return dim.select(*DIM_JOIN, "season_driver_team_key")


def lap_facts(stg_laps: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged laps with the dimension key and the clear-track flag.

    ``is_only_clear_track`` is the status decoded by ``track_status_flags``;
    that table holds every non-NULL status of the laps, so the lookup equals
    comparing the status with '1' (NULL for a NULL status) and needs no join.
    """
    joined = stg_laps.join(_dimension_keys(dim), DIM_JOIN, "left")
    clear = (F.col("track_status_concat") == F.lit("1")).alias("is_only_clear_track")
    cols = [clear if c == "is_only_clear_track" else F.col(c) for c in FACT_LAP_COLUMNS]
    extra = [F.col(ENTRY_CAR)] if ENTRY_CAR in stg_laps.columns else []
    return joined.select(*cols, *extra)


def classify_results(results: DataFrame) -> DataFrame:
    """Add the five outcome columns; the three booleans are never NULL."""
    numeric = digits_to_long(F.col("classified_position"))
    return results.withColumns({
        "has_finishing_position": F.col("finishing_position").isNotNull(),
        "has_classified_position_numeric": numeric.isNotNull(),
        "classified_position_numeric": numeric,
        "not_classified_reason": F.when(
            F.col("classified_position").isNotNull() & numeric.isNull(), F.col("classified_position")
        ),
        "has_finished_status": F.coalesce(F.col("race_status") == F.lit("Finished"), F.lit(False)),
    })


def result_facts(stg_results: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged results with the dimension key and outcome columns."""
    joined = stg_results.join(_dimension_keys(dim), DIM_JOIN, "left")
    return classify_results(joined).select(*FACT_RESULT_COLUMNS)


def public_lap_facts(fct_laps: DataFrame) -> DataFrame:
    return fct_laps.select(*FACT_LAP_COLUMNS)
