-- uses: laps_replayed, results_replayed
SELECT 'laps_raw' AS table_name, year, count(*) AS row_count,
    count(*) FILTER (WHERE lap_id IS NULL) AS null_id_rows
FROM laps_replayed GROUP BY year
UNION ALL
SELECT 'results_raw', year, count(*), count(*) FILTER (WHERE result_id IS NULL)
FROM results_replayed GROUP BY year
