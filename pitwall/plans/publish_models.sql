-- uses: dim_season_drivers_teams, fct_laps, fct_results, rpt_tyre_degradation, rpt_pit_efficiency, rpt_race_result_vs_pace
SELECT 'dim_season_drivers_teams' AS model, year, count(*) AS row_count FROM dim_season_drivers_teams GROUP BY year
UNION ALL SELECT 'fct_laps', year, count(*) FROM fct_laps GROUP BY year
UNION ALL SELECT 'fct_results', year, count(*) FROM fct_results GROUP BY year
UNION ALL SELECT 'rpt_tyre_degradation', year, count(*) FROM rpt_tyre_degradation GROUP BY year
UNION ALL SELECT 'rpt_pit_efficiency', year, count(*) FROM rpt_pit_efficiency GROUP BY year
UNION ALL SELECT 'rpt_race_result_vs_pace', year, count(*) FROM rpt_race_result_vs_pace GROUP BY year
