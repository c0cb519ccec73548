-- uses: fct_results, rpt_tyre_degradation, rpt_pit_efficiency
WITH pace AS (
    SELECT year, event_id_within_year, driver_number, compound,
        count(*) AS number_of_clear_laps_used,
        avg(lap_time_seconds) AS avg_clear_lap_time_seconds,
        avg(slowed_down_by_seconds) AS avg_lap_degradation_seconds,
        max(slowed_down_by_seconds) AS max_lap_degradation_seconds
    FROM rpt_tyre_degradation
    GROUP BY year, event_id_within_year, driver_number, compound
),
pits AS (
    SELECT year, event_id_within_year, driver_number,
        CAST(count(*) FILTER (WHERE is_valid_pit_efficiency_event) AS BIGINT) AS number_of_valid_pit_events,
        avg(CASE WHEN is_valid_pit_efficiency_event THEN pit_length_seconds END) AS avg_valid_pit_length_seconds,
        max(CASE WHEN is_valid_pit_efficiency_event THEN pit_length_seconds END) AS max_valid_pit_length_seconds,
        sum(CASE WHEN is_valid_pit_efficiency_event THEN pit_length_seconds END) AS total_valid_pit_length_seconds
    FROM rpt_pit_efficiency
    GROUP BY year, event_id_within_year, driver_number
)
SELECT
    r.result_id, r.year, r.event_id_within_year, r.event_name, r.season_driver_team_key,
    r.driver_number, r.finishing_position, r.classified_position, r.grid_position, r.points,
    r.completed_laps, r.gap_or_total_driver_race_time_seconds, r.race_status, p.compound,
    p.number_of_clear_laps_used, p.avg_clear_lap_time_seconds, p.avg_lap_degradation_seconds,
    p.max_lap_degradation_seconds, s.number_of_valid_pit_events,
    s.avg_valid_pit_length_seconds, s.max_valid_pit_length_seconds,
    s.total_valid_pit_length_seconds
FROM fct_results r
LEFT JOIN pace p ON r.year = p.year AND r.event_id_within_year = p.event_id_within_year
    AND r.driver_number = p.driver_number
LEFT JOIN pits s ON r.year = s.year AND r.event_id_within_year = s.event_id_within_year
    AND r.driver_number = s.driver_number
