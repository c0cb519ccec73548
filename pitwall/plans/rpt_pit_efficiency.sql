-- uses: fct_laps
WITH lagged AS (
    SELECT *,
        lag(pit_in_time_seconds) OVER w AS previous_pit_in_time_seconds,
        right(lag(track_status_concat) OVER w, 1) AS previous_lap_final_track_status
    FROM fct_laps
    WHERE pit_in_time_seconds IS NOT NULL OR pit_out_time_seconds IS NOT NULL
    WINDOW w AS (
        PARTITION BY year, event_id_within_year, driver_number
        ORDER BY lap_number ASC NULLS FIRST, pit_in_time_seconds ASC NULLS FIRST,
                 pit_out_time_seconds ASC NULLS FIRST, track_status_concat ASC NULLS FIRST,
                 season_driver_team_key ASC NULLS FIRST, stint_nr ASC NULLS FIRST,
                 lap_time_seconds ASC NULLS FIRST, compound ASC NULLS FIRST,
                 tyre_life_in_laps ASC NULLS FIRST, lap_id ASC NULLS FIRST)
)
SELECT
    lap_id, year, event_id_within_year, driver_number, season_driver_team_key,
    track_status_concat, lap_number, stint_nr, lap_time_seconds, pit_in_time_seconds,
    previous_pit_in_time_seconds, previous_lap_final_track_status,
    pit_out_time_seconds - previous_pit_in_time_seconds AS pit_length_seconds,
    coalesce(previous_lap_final_track_status <> '5'
        AND pit_out_time_seconds - previous_pit_in_time_seconds IS NOT NULL
        AND pit_out_time_seconds - previous_pit_in_time_seconds < 60, false)
        AS is_valid_pit_efficiency_event,
    pit_out_time_seconds, compound, tyre_life_in_laps
FROM lagged
