-- uses: fct_laps, dim_season_drivers_teams
WITH per_car AS (
    SELECT l.year, l.event_id_within_year, d.team_name, l.driver_number,
        avg(l.lap_time_seconds) AS mean_lap
    FROM fct_laps l
    JOIN dim_season_drivers_teams d ON l.season_driver_team_key = d.season_driver_team_key
    WHERE l.is_only_clear_track IS TRUE AND l.pit_in_time_seconds IS NULL
        AND l.pit_out_time_seconds IS NULL AND l.lap_time_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT year, event_id_within_year, team_name, count(*) AS cars,
    min(mean_lap) AS fastest_car_mean_seconds, max(mean_lap) AS slowest_car_mean_seconds,
    max(mean_lap) - min(mean_lap) AS gap_seconds
FROM per_car
GROUP BY year, event_id_within_year, team_name
HAVING count(*) >= 2
