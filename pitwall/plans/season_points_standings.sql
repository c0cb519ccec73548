-- uses: stg_results
WITH per_key AS (
    SELECT year, event_id_within_year, driver_number, max(driver_id) AS driver_id, max(points) AS points,
        max(classified_position) AS classified_position
    FROM stg_results
    GROUP BY year, event_id_within_year, driver_number
),
s AS (
    SELECT year, driver_id, count(*) AS results,
        count(*) FILTER (WHERE classified_position = '1') AS wins, sum(points) AS points
    FROM per_key GROUP BY year, driver_id
)
SELECT year, driver_id, results, wins, points,
    CAST(CASE WHEN points IS NULL THEN 1
         ELSE rank() OVER (PARTITION BY year ORDER BY points DESC NULLS LAST) END AS BIGINT)
        AS rank_in_year
FROM s
