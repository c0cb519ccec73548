-- uses: stg_laps
WITH laps AS (
    SELECT year, event_id_within_year, driver_number, lap_number,
        min(lap_time_seconds) AS lap_time_seconds
    FROM stg_laps
    WHERE lap_time_seconds IS NOT NULL AND is_accurate IS TRUE
        AND NOT coalesce(is_fastf1_generated, false)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY year, event_id_within_year
        ORDER BY lap_time_seconds) AS BIGINT) AS rank_in_race
    FROM laps
)
WHERE rank_in_race <= 3
