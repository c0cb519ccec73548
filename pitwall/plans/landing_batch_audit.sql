-- uses: landed_laps
WITH keyed AS (
    SELECT *, CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|'
        || coalesce(DriverNumber, '') || '|' || CAST(LapNumber AS VARCHAR) AS key_text
    FROM landed_laps
),
dated AS (
    SELECT *, min(landed_at) OVER (PARTITION BY key_text) AS first_landed_at FROM keyed
)
SELECT year, landed_at, count(DISTINCT event_id) AS races, count(*) AS rows,
    count(*) FILTER (WHERE key_text IS NOT NULL AND landed_at = first_landed_at) AS new_key_rows,
    count(*) FILTER (WHERE key_text IS NULL) AS null_key_rows
FROM dated
GROUP BY year, landed_at
