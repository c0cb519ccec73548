-- uses: rpt_tyre_degradation
SELECT year, compound, tyre_life_in_laps, count(*) AS laps,
    avg(slowed_down_by_seconds) AS avg_slowdown_seconds
FROM rpt_tyre_degradation
GROUP BY year, compound, tyre_life_in_laps
