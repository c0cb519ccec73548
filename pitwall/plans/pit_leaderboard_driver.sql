-- uses: rpt_pit_efficiency, dim_season_drivers_teams
WITH g AS (
    SELECT p.year, d.driver_id, count(*) AS valid_stops, avg(p.pit_length_seconds) AS avg_pit_seconds,
        sum(p.pit_length_seconds) AS total_pit_seconds
    FROM rpt_pit_efficiency p
    JOIN dim_season_drivers_teams d ON p.season_driver_team_key = d.season_driver_team_key
    WHERE p.is_valid_pit_efficiency_event
    GROUP BY p.year, d.driver_id
)
SELECT year, driver_id, valid_stops, avg_pit_seconds, total_pit_seconds,
    CAST(CASE WHEN total_pit_seconds IS NULL THEN 1
         ELSE rank() OVER (PARTITION BY year ORDER BY total_pit_seconds DESC NULLS LAST) END AS BIGINT)
        AS rank_in_year
FROM g
