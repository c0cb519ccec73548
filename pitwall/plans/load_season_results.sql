-- uses: results_replayed
SELECT * FROM results_replayed WHERE year = (SELECT max(year) FROM lap_timing)
