"""Every job of the library by name, each a function of (spark, landing root)."""

from __future__ import annotations

from pitwall.plans import (
    analysis, audits, circuits, field, incremental, loads, models, prediction, publish, quality, stops, teams, tyre_fits, value_checks,
)
from pitwall.sources import landing
from pitwall.streaming import ingest

JOBS = {
    "read_landed_laps": landing.read_landed_laps,
    "read_landed_results": landing.read_landed_results,
    "stg_laps": models.stg_laps,
    "stg_results": models.stg_results,
    "int_track_status": models.int_track_status,
    "dim_season_drivers_teams": models.dim_season_drivers_teams,
    "fct_laps": models.fct_laps,
    "fct_results": models.fct_results,
    "rpt_tyre_degradation": models.rpt_tyre_degradation,
    "rpt_pit_efficiency": models.rpt_pit_efficiency,
    "rpt_race_result_vs_pace": models.rpt_race_result_vs_pace,
    "quality_report": quality.quality_report,
    "refresh_season": publish.refresh_season,
    "backfill_warehouse": publish.backfill_warehouse,
    "incremental_refresh": incremental.incremental_refresh,
    "publish_models": publish.publish_models,
    "rebuild_season_models": publish.rebuild_season_models,
    "load_season_laps": loads.load_season_laps,
    "load_season_results": loads.load_season_results,
    "load_all_seasons": loads.load_all_seasons,
    "resume_after_stop": loads.resume_after_stop,
    "land_race_files": loads.land_race_files,
    "trial_first_race": loads.trial_first_race,
    "upsert_corrected_results": loads.upsert_corrected_results,
    "stream_landed_laps": ingest.stream_landed_laps,
    "stream_landed_results": ingest.stream_landed_results,
    "points_finish_model": prediction.points_finish_model,
    "lap_time_model": prediction.lap_time_model,
    "place_changes_by_cause": field.place_changes_by_cause,
    "laps_in_traffic": field.laps_in_traffic,
    "neutralised_periods": field.neutralised_periods,
    "time_lost_to_winner": field.time_lost_to_winner,
    "stint_tyre_cliffs": tyre_fits.stint_tyre_cliffs,
    "best_stop_plan": tyre_fits.best_stop_plan,
    "team_identities": teams.team_identities,
    "driver_ratings": teams.driver_ratings,
    "circuit_report": circuits.circuit_report,
    "value_quality_report": value_checks.value_quality_report,
    "undercut_gain": stops.undercut_gain,
    "safety_car_stop_savings": stops.safety_car_stop_savings,
    **{name: getattr(analysis, name) for name in (
        "degradation_curve", "tyre_life_cliff", "race_strategies", "teammate_pace_gap",
        "team_compound_degradation", "pit_leaderboard_team", "pit_leaderboard_driver",
        "pit_time_by_track_status", "pace_by_finish", "positions_gained_by_stops",
        "results_pace_correlation", "driver_season_summary", "team_season_summary",
        "season_points_standings", "retirement_reasons", "stint_summary", "stint_degradation_slope",
        "stint_length_by_compound", "compound_usage_by_season", "track_status_lap_share",
        "fastest_laps_per_race", "lap_count_mismatches", "pit_length_quantiles_approx",
        "degradation_quantiles_approx", "distinct_drivers_approx")},
    **{name: getattr(audits, name) for name in (
        "race_events", "lap_keys", "late_corrections", "result_corrections", "partial_race_loads",
        "missing_calendar_races", "late_landed_races", "duplicate_landed_rows", "duplicate_keys",
        "team_name_conflicts", "driver_team_changes", "landing_batch_audit")},
}

# Jobs that take a season; without one they use the latest landed season.
SEASON_JOBS = {"refresh_season", "rebuild_season_models", "load_season_laps", "load_season_results",
               "trial_first_race"}
# Jobs that can add to a lasting warehouse.
WAREHOUSE_JOBS = {"refresh_season", "backfill_warehouse", "incremental_refresh"}
# Of these, jobs that can stop at a season's first race.
TRIAL_JOBS = {"refresh_season", "backfill_warehouse"}
