-- uses: stg_laps
WITH per AS (
    SELECT year, compound, count(*) AS laps,
        count(DISTINCT (event_id_within_year, driver_number)) AS entries
    FROM stg_laps GROUP BY year, compound
)
SELECT year, compound, laps, laps / sum(laps) OVER (PARTITION BY year) AS share_of_year, entries
FROM per
