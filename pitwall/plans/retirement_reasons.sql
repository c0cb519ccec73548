-- uses: fct_results, dim_season_drivers_teams
SELECT r.year, d.team_id, r.race_status, count(DISTINCT r.result_id) AS entries
FROM fct_results r
JOIN dim_season_drivers_teams d ON r.season_driver_team_key = d.season_driver_team_key
WHERE NOT r.has_finished_status AND r.not_classified_reason IS NOT NULL
GROUP BY r.year, d.team_id, r.race_status
