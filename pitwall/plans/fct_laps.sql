-- uses: stg_laps, dim_season_drivers_teams, int_track_status
SELECT
    l.lap_id, l.year, l.event_id_within_year, l.driver_number, d.season_driver_team_key,
    l.track_status_concat, l.lap_number, l.stint_nr, l.total_session_time_seconds,
    l.lap_time_seconds, l.lap_start_time_seconds, l.pit_out_time_seconds,
    l.pit_in_time_seconds, l.sector_1_time_seconds, l.sector_2_time_seconds,
    l.sector_3_time_seconds, l.time_of_setting_sector_1_time_seconds,
    l.time_of_setting_sector_2_time_seconds, l.time_of_setting_sector_3_time_seconds,
    l.trap_sector_1_speed, l.trap_sector_2_speed, l.trap_finish_line_speed,
    l.trap_high_speed_zone_speed, l.lap_end_position, l.compound, l.tyre_life_in_laps,
    l.is_fresh_tyre, l.is_personal_best, l.is_fastf1_generated, l.is_accurate,
    s.is_only_clear_track, l.loaded_at
FROM stg_laps l
LEFT JOIN dim_season_drivers_teams d
    ON l.year = d.year AND l.driver_number = d.driver_number AND l.team_name = d.team_name
LEFT JOIN int_track_status s ON l.track_status_concat = s.track_status_concat
