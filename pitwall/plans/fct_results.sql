-- uses: stg_results, dim_season_drivers_teams
SELECT
    r.result_id, r.year, r.event_id_within_year, r.driver_number, r.event_name,
    d.season_driver_team_key, r.finishing_position, r.classified_position, r.grid_position,
    r.gap_or_total_driver_race_time_seconds, r.race_status, r.points, r.completed_laps,
    r.finishing_position IS NOT NULL AS has_finishing_position,
    regexp_full_match(coalesce(r.classified_position, ''), '[0-9]+')
        AND TRY_CAST(r.classified_position AS BIGINT) IS NOT NULL AS has_classified_position_numeric,
    CASE WHEN regexp_full_match(r.classified_position, '[0-9]+')
        THEN TRY_CAST(r.classified_position AS BIGINT) END AS classified_position_numeric,
    CASE WHEN r.classified_position IS NOT NULL
        AND NOT (regexp_full_match(r.classified_position, '[0-9]+')
                 AND TRY_CAST(r.classified_position AS BIGINT) IS NOT NULL)
        THEN r.classified_position END AS not_classified_reason,
    coalesce(r.race_status = 'Finished', false) AS has_finished_status,
    r.loaded_at
FROM stg_results r
LEFT JOIN dim_season_drivers_teams d
    ON r.year = d.year AND r.driver_number = d.driver_number AND r.team_name = d.team_name
