-- uses: rpt_tyre_degradation, dim_season_drivers_teams
SELECT t.year, d.team_name, t.compound, count(*) AS laps,
    avg(t.slowed_down_by_seconds) AS avg_slowdown_seconds,
    max(t.slowed_down_by_seconds) AS max_slowdown_seconds
FROM rpt_tyre_degradation t
JOIN dim_season_drivers_teams d ON t.season_driver_team_key = d.season_driver_team_key
GROUP BY t.year, d.team_name, t.compound
