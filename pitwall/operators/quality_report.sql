-- uses: stg_laps, stg_results, dim_season_drivers_teams, fct_laps, fct_results, rpt_tyre_degradation, rpt_pit_efficiency, rpt_race_result_vs_pace
SELECT 'stg_laps' AS model, 'lap_id' AS column_name, 'unique' AS check_name,
    (SELECT count(*) FROM (SELECT lap_id FROM stg_laps WHERE lap_id IS NOT NULL GROUP BY lap_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'stg_laps', 'lap_id', 'not_null', (SELECT count(*) FROM stg_laps WHERE lap_id IS NULL)
UNION ALL SELECT 'stg_results', 'result_id', 'unique',
    (SELECT count(*) FROM (SELECT result_id FROM stg_results WHERE result_id IS NOT NULL GROUP BY result_id HAVING count(*) > 1))
UNION ALL SELECT 'stg_results', 'result_id', 'not_null', (SELECT count(*) FROM stg_results WHERE result_id IS NULL)
UNION ALL SELECT 'dim_season_drivers_teams', 'season_driver_team_key', 'unique',
    (SELECT count(*) FROM (SELECT season_driver_team_key FROM dim_season_drivers_teams WHERE season_driver_team_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_season_drivers_teams', 'season_driver_team_key', 'not_null',
    (SELECT count(*) FROM dim_season_drivers_teams WHERE season_driver_team_key IS NULL)
UNION ALL SELECT 'fct_laps', 'lap_id', 'unique',
    (SELECT count(*) FROM (SELECT lap_id FROM fct_laps WHERE lap_id IS NOT NULL GROUP BY lap_id HAVING count(*) > 1))
UNION ALL SELECT 'fct_laps', 'lap_id', 'not_null', (SELECT count(*) FROM fct_laps WHERE lap_id IS NULL)
UNION ALL SELECT 'fct_laps', 'season_driver_team_key', 'not_null',
    (SELECT count(*) FROM fct_laps WHERE season_driver_team_key IS NULL)
UNION ALL SELECT 'fct_laps', 'season_driver_team_key', 'relationships',
    (SELECT count(*) FROM fct_laps f WHERE season_driver_team_key IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM dim_season_drivers_teams d WHERE d.season_driver_team_key = f.season_driver_team_key))
UNION ALL SELECT 'fct_results', 'result_id', 'unique',
    (SELECT count(*) FROM (SELECT result_id FROM fct_results WHERE result_id IS NOT NULL GROUP BY result_id HAVING count(*) > 1))
UNION ALL SELECT 'fct_results', 'result_id', 'not_null', (SELECT count(*) FROM fct_results WHERE result_id IS NULL)
UNION ALL SELECT 'fct_results', 'season_driver_team_key', 'not_null',
    (SELECT count(*) FROM fct_results WHERE season_driver_team_key IS NULL)
UNION ALL SELECT 'fct_results', 'season_driver_team_key', 'relationships',
    (SELECT count(*) FROM fct_results f WHERE season_driver_team_key IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM dim_season_drivers_teams d WHERE d.season_driver_team_key = f.season_driver_team_key))
UNION ALL SELECT 'rpt_tyre_degradation', 'lap_id', 'unique',
    (SELECT count(*) FROM (SELECT lap_id FROM rpt_tyre_degradation WHERE lap_id IS NOT NULL GROUP BY lap_id HAVING count(*) > 1))
UNION ALL SELECT 'rpt_tyre_degradation', 'lap_id', 'not_null', (SELECT count(*) FROM rpt_tyre_degradation WHERE lap_id IS NULL)
UNION ALL SELECT 'rpt_tyre_degradation', 'season_driver_team_key', 'not_null',
    (SELECT count(*) FROM rpt_tyre_degradation WHERE season_driver_team_key IS NULL)
UNION ALL SELECT 'rpt_tyre_degradation', 'season_driver_team_key', 'relationships',
    (SELECT count(*) FROM rpt_tyre_degradation f WHERE season_driver_team_key IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM dim_season_drivers_teams d WHERE d.season_driver_team_key = f.season_driver_team_key))
UNION ALL SELECT 'rpt_pit_efficiency', 'lap_id', 'unique',
    (SELECT count(*) FROM (SELECT lap_id FROM rpt_pit_efficiency WHERE lap_id IS NOT NULL GROUP BY lap_id HAVING count(*) > 1))
UNION ALL SELECT 'rpt_pit_efficiency', 'lap_id', 'not_null', (SELECT count(*) FROM rpt_pit_efficiency WHERE lap_id IS NULL)
UNION ALL SELECT 'rpt_pit_efficiency', 'season_driver_team_key', 'not_null',
    (SELECT count(*) FROM rpt_pit_efficiency WHERE season_driver_team_key IS NULL)
UNION ALL SELECT 'rpt_pit_efficiency', 'season_driver_team_key', 'relationships',
    (SELECT count(*) FROM rpt_pit_efficiency f WHERE season_driver_team_key IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM dim_season_drivers_teams d WHERE d.season_driver_team_key = f.season_driver_team_key))
UNION ALL SELECT 'rpt_race_result_vs_pace', 'result_id', 'not_null',
    (SELECT count(*) FROM rpt_race_result_vs_pace WHERE result_id IS NULL)
UNION ALL SELECT 'rpt_race_result_vs_pace', 'season_driver_team_key', 'not_null',
    (SELECT count(*) FROM rpt_race_result_vs_pace WHERE season_driver_team_key IS NULL)
UNION ALL SELECT 'rpt_race_result_vs_pace', 'season_driver_team_key', 'relationships',
    (SELECT count(*) FROM rpt_race_result_vs_pace f WHERE season_driver_team_key IS NOT NULL AND NOT EXISTS
        (SELECT 1 FROM dim_season_drivers_teams d WHERE d.season_driver_team_key = f.season_driver_team_key))
