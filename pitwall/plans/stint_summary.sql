-- uses: stg_laps
WITH c AS (
    SELECT *, (track_status_concat = '1' AND pit_in_time_seconds IS NULL
        AND pit_out_time_seconds IS NULL AND lap_time_seconds IS NOT NULL
        AND tyre_life_in_laps IS NOT NULL) AS clean
    FROM stg_laps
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
stints AS (
    SELECT year, event_id_within_year, driver_number, stint_nr,
        min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps,
        count(*) FILTER (WHERE clean) AS clean_laps,
        min(tyre_life_in_laps) AS start_tyre_life, max(tyre_life_in_laps) AS end_tyre_life,
        avg(CASE WHEN clean THEN lap_time_seconds END) AS mean_clean_lap_seconds
    FROM c
    GROUP BY ALL
)
SELECT s.year, s.event_id_within_year, s.driver_number, s.stint_nr, m.compound,
    s.first_lap, s.last_lap, s.laps, s.clean_laps, s.start_tyre_life, s.end_tyre_life,
    s.mean_clean_lap_seconds
FROM stints s
LEFT JOIN modes m ON s.year = m.year AND s.event_id_within_year = m.event_id_within_year
    AND s.driver_number IS NOT DISTINCT FROM m.driver_number
    AND s.stint_nr IS NOT DISTINCT FROM m.stint_nr
