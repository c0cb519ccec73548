-- uses: results_collapsed
SELECT year, number_of_valid_pit_events, count(DISTINCT result_id) AS results,
    avg(CASE WHEN grid_position IS NOT NULL AND finishing_position IS NOT NULL AND grid_position > 0
        THEN CAST(grid_position - finishing_position AS DOUBLE) END) AS avg_positions_gained,
    avg(total_valid_pit_length_seconds) AS avg_total_pit_seconds
FROM results_collapsed
GROUP BY year, number_of_valid_pit_events
