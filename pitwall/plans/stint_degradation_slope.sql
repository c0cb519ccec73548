-- uses: stg_laps
WITH c AS (
    SELECT * FROM stg_laps
    WHERE track_status_concat = '1' AND pit_in_time_seconds IS NULL
        AND pit_out_time_seconds IS NULL AND lap_time_seconds IS NOT NULL
        AND tyre_life_in_laps IS NOT NULL
),
modes AS (
    SELECT year, event_id_within_year, driver_number, stint_nr, compound
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY year, event_id_within_year, driver_number, stint_nr
            ORDER BY n DESC, compound) AS pick
        FROM (
            SELECT year, event_id_within_year, driver_number, stint_nr, compound, count(*) AS n
            FROM c WHERE compound IS NOT NULL
            GROUP BY ALL
        )
    )
    WHERE pick = 1
),
fit AS (
    SELECT year, event_id_within_year, driver_number, stint_nr, count(*) AS clean_laps,
        regr_slope(lap_time_seconds, CAST(tyre_life_in_laps AS DOUBLE)) AS slope_seconds_per_lap,
        regr_intercept(lap_time_seconds, CAST(tyre_life_in_laps AS DOUBLE)) AS intercept_seconds
    FROM c
    GROUP BY ALL
    HAVING count(*) >= 3 AND min(tyre_life_in_laps) < max(tyre_life_in_laps)
)
SELECT f.year, f.event_id_within_year, f.driver_number, f.stint_nr, m.compound, f.clean_laps,
    f.slope_seconds_per_lap, f.intercept_seconds
FROM fit f
LEFT JOIN modes m ON f.year = m.year AND f.event_id_within_year = m.event_id_within_year
    AND f.driver_number IS NOT DISTINCT FROM m.driver_number
    AND f.stint_nr IS NOT DISTINCT FROM m.stint_nr
