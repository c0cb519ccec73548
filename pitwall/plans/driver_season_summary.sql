-- uses: fct_results, rpt_pit_efficiency, rpt_tyre_degradation, dim_season_drivers_teams
WITH res AS (
    SELECT r.*, d.driver_id AS g
    FROM fct_results r
    JOIN dim_season_drivers_teams d ON r.season_driver_team_key = d.season_driver_team_key
),
per_result AS (
    SELECT year, g, result_id, max(CAST(has_finished_status AS INTEGER)) AS finished,
        max(points) AS points
    FROM res GROUP BY year, g, result_id
),
parts AS (
    SELECT year, g, count(DISTINCT event_id_within_year) AS races, NULL::BIGINT AS finishes,
        NULL::DOUBLE AS points, NULL::BIGINT AS valid_stops, NULL::DOUBLE AS total_pit_seconds,
        NULL::DOUBLE AS deg_sum, NULL::BIGINT AS deg_n
    FROM res GROUP BY year, g
    UNION ALL
    SELECT year, g, NULL, count(*) FILTER (WHERE finished = 1), sum(points), NULL, NULL, NULL, NULL
    FROM per_result GROUP BY year, g
    UNION ALL
    SELECT p.year, d.driver_id, NULL, NULL, NULL,
        count(*) FILTER (WHERE p.is_valid_pit_efficiency_event),
        sum(CASE WHEN p.is_valid_pit_efficiency_event THEN p.pit_length_seconds END), NULL, NULL
    FROM rpt_pit_efficiency p
    JOIN dim_season_drivers_teams d ON p.season_driver_team_key = d.season_driver_team_key
    GROUP BY p.year, d.driver_id
    UNION ALL
    SELECT t.year, d.driver_id, NULL, NULL, NULL, NULL, NULL, sum(t.slowed_down_by_seconds),
        count(t.slowed_down_by_seconds)
    FROM rpt_tyre_degradation t
    JOIN dim_season_drivers_teams d ON t.season_driver_team_key = d.season_driver_team_key
    GROUP BY t.year, d.driver_id
)
SELECT year, g AS driver_id,
    CAST(coalesce(sum(races), 0) AS BIGINT) AS races,
    CAST(coalesce(sum(finishes), 0) AS BIGINT) AS finishes,
    sum(points) AS points,
    CAST(coalesce(sum(valid_stops), 0) AS BIGINT) AS valid_stops,
    sum(total_pit_seconds) AS total_pit_seconds,
    sum(deg_sum) / sum(deg_n) AS avg_lap_degradation_seconds
FROM parts
GROUP BY year, g
