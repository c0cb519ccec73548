-- uses: laps_replayed
SELECT * FROM laps_replayed WHERE year = (SELECT max(year) FROM lap_timing)
