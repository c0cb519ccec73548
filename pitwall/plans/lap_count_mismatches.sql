-- uses: stg_results, stg_laps
WITH timed AS (
    SELECT year, event_id_within_year, driver_number, count(DISTINCT lap_number) AS timed_laps
    FROM stg_laps WHERE NOT coalesce(is_fastf1_generated, false)
    GROUP BY ALL
),
entries AS (
    SELECT DISTINCT year, event_id_within_year, driver_number, completed_laps
    FROM stg_results WHERE driver_number IS NOT NULL
)
SELECT e.year, e.event_id_within_year, e.driver_number, e.completed_laps,
    CAST(coalesce(t.timed_laps, 0) AS BIGINT) AS timed_laps
FROM entries e
LEFT JOIN timed t ON e.year = t.year AND e.event_id_within_year = t.event_id_within_year
    AND e.driver_number = t.driver_number
WHERE e.completed_laps IS NULL OR e.completed_laps <> coalesce(t.timed_laps, 0)
