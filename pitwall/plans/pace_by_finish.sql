-- uses: results_collapsed
SELECT year, finishing_position, count(DISTINCT result_id) AS results,
    avg(degradation) AS avg_lap_degradation_seconds,
    avg(total_valid_pit_length_seconds) AS avg_total_pit_seconds
FROM results_collapsed
GROUP BY year, finishing_position
