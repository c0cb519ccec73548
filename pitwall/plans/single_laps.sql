-- uses: stg_laps
SELECT year, event_id_within_year, driver_number, lap_number,
    min(pit_in_time_seconds) AS pit_in, min(pit_out_time_seconds) AS pit_out,
    min(track_status_concat) AS status, min(lap_time_seconds) AS lap_time,
    min(lap_end_position) AS place, min(total_session_time_seconds) AS clock, min(compound) AS compound
FROM stg_laps
WHERE driver_number IS NOT NULL
GROUP BY year, event_id_within_year, driver_number, lap_number
