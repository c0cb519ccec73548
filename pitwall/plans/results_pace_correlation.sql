-- uses: results_collapsed
WITH p AS (
    SELECT year,
        CASE WHEN finishing_position IS NOT NULL AND degradation IS NOT NULL
            THEN CAST(finishing_position AS DOUBLE) END AS dx,
        CASE WHEN finishing_position IS NOT NULL AND degradation IS NOT NULL
            THEN degradation END AS dy,
        CASE WHEN finishing_position IS NOT NULL AND total_valid_pit_length_seconds IS NOT NULL
            THEN CAST(finishing_position AS DOUBLE) END AS px,
        CASE WHEN finishing_position IS NOT NULL AND total_valid_pit_length_seconds IS NOT NULL
            THEN total_valid_pit_length_seconds END AS py
    FROM results_collapsed
)
SELECT year,
    count(dx) AS n_degradation,
    CASE WHEN count(dx) >= 2 AND var_pop(dx) > 0 AND var_pop(dy) > 0 THEN corr(dx, dy) END
        AS corr_position_degradation,
    count(px) AS n_pit,
    CASE WHEN count(px) >= 2 AND var_pop(px) > 0 AND var_pop(py) > 0 THEN corr(px, py) END
        AS corr_position_pit_total
FROM p
GROUP BY year
