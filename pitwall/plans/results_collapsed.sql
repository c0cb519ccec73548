-- uses: rpt_race_result_vs_pace
-- One row per result: compound rows folded back, degradation weighted by the
-- clean laps used.
SELECT result_id, max(year) AS year, max(event_id_within_year) AS event_id_within_year,
    max(driver_number) AS driver_number, max(finishing_position) AS finishing_position,
    max(grid_position) AS grid_position, max(points) AS points,
    sum(avg_lap_degradation_seconds * number_of_clear_laps_used)
        / sum(CASE WHEN avg_lap_degradation_seconds IS NOT NULL THEN number_of_clear_laps_used END)
        AS degradation,
    sum(avg_clear_lap_time_seconds * number_of_clear_laps_used)
        / sum(CASE WHEN avg_clear_lap_time_seconds IS NOT NULL THEN number_of_clear_laps_used END)
        AS clear_lap_time,
    max(number_of_valid_pit_events) AS number_of_valid_pit_events,
    max(total_valid_pit_length_seconds) AS total_valid_pit_length_seconds
FROM rpt_race_result_vs_pace
GROUP BY result_id
