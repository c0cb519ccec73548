-- uses: stint_summary
SELECT year, compound, count(*) AS stints, avg(laps) AS avg_stint_laps, max(laps) AS max_stint_laps
FROM stint_summary
GROUP BY year, compound
