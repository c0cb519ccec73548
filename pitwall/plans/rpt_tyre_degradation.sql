-- uses: fct_laps, fct_results
WITH clean AS (
    SELECT * FROM fct_laps
    WHERE is_only_clear_track IS TRUE
      AND pit_in_time_seconds IS NULL AND pit_out_time_seconds IS NULL
      AND lap_time_seconds IS NOT NULL AND tyre_life_in_laps IS NOT NULL
),
lagged AS (
    SELECT *,
        lag(lap_time_seconds) OVER w AS lagged_lap_time,
        lag(tyre_life_in_laps) OVER w AS lagged_tyre_age
    FROM clean
    WINDOW w AS (
        PARTITION BY year, event_id_within_year, driver_number, stint_nr
        ORDER BY lap_number ASC NULLS FIRST, lap_time_seconds ASC NULLS FIRST,
                 tyre_life_in_laps ASC NULLS FIRST, season_driver_team_key ASC NULLS FIRST,
                 compound ASC NULLS FIRST, lap_id ASC NULLS FIRST)
),
events AS (SELECT DISTINCT year, event_id_within_year, event_name FROM fct_results)
SELECT
    g.lap_id, g.year, g.event_id_within_year, g.driver_number, g.season_driver_team_key,
    g.lap_number, g.stint_nr, g.lap_time_seconds, g.lagged_lap_time, g.compound,
    g.tyre_life_in_laps, g.lagged_tyre_age,
    g.lap_time_seconds - g.lagged_lap_time AS slowed_down_by_seconds,
    e.event_name
FROM lagged g
LEFT JOIN events e ON g.year = e.year AND g.event_id_within_year = e.event_id_within_year
WHERE g.tyre_life_in_laps = g.lagged_tyre_age + 1
