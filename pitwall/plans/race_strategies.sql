-- uses: stint_summary, stg_results
WITH per_entry AS (
    SELECT year, event_id_within_year, driver_number,
        string_agg(coalesce(compound, '?'), '-' ORDER BY stint_nr) AS strategy,
        count(*) - 1 AS stops
    FROM stint_summary
    WHERE stint_nr IS NOT NULL AND driver_number IS NOT NULL
    GROUP BY year, event_id_within_year, driver_number
),
finish AS (
    SELECT year, event_id_within_year, driver_number, max(finishing_position) AS finishing_position
    FROM stg_results WHERE driver_number IS NOT NULL
    GROUP BY ALL
)
SELECT e.year, e.strategy, count(*) AS entries, max(e.stops) AS stops,
    avg(f.finishing_position) AS avg_finishing_position
FROM per_entry e
LEFT JOIN finish f ON e.year = f.year AND e.event_id_within_year = f.event_id_within_year
    AND e.driver_number IS NOT DISTINCT FROM f.driver_number
GROUP BY e.year, e.strategy
