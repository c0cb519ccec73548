-- uses: fct_laps, fct_results, rpt_tyre_degradation, rpt_pit_efficiency, rpt_race_result_vs_pace
WITH season AS (SELECT max(year) AS y FROM lap_timing)
SELECT 'fct_laps' AS model, count(*) AS row_count FROM fct_laps, season WHERE year = season.y
UNION ALL SELECT 'fct_results', count(*) FROM fct_results, season WHERE year = season.y
UNION ALL SELECT 'rpt_tyre_degradation', count(*) FROM rpt_tyre_degradation, season WHERE year = season.y
UNION ALL SELECT 'rpt_pit_efficiency', count(*) FROM rpt_pit_efficiency, season WHERE year = season.y
UNION ALL SELECT 'rpt_race_result_vs_pace', count(*) FROM rpt_race_result_vs_pace, season WHERE year = season.y
