-- uses: stg_laps, stg_results
SELECT model, key_text, count(*) AS copies
FROM (
    SELECT 'stg_laps' AS model, CAST(year AS VARCHAR) || '|' || CAST(event_id_within_year AS VARCHAR)
        || '|' || coalesce(driver_number, '') || '|' || CAST(lap_number AS VARCHAR) AS key_text
    FROM stg_laps
    UNION ALL
    SELECT 'stg_results', CAST(year AS VARCHAR) || '|' || CAST(event_id_within_year AS VARCHAR)
        || '|' || driver_number
    FROM stg_results
)
GROUP BY model, key_text
HAVING count(*) > 1
