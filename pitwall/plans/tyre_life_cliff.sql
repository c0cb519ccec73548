-- uses: degradation_curve
SELECT year, compound, cliff_tyre_age, avg_slowdown_seconds, laps
FROM (
    SELECT year, compound, tyre_life_in_laps AS cliff_tyre_age, avg_slowdown_seconds, laps,
        row_number() OVER (PARTITION BY year, compound ORDER BY tyre_life_in_laps) AS pick
    FROM degradation_curve
    WHERE laps >= 5 AND avg_slowdown_seconds > 0.2 AND tyre_life_in_laps IS NOT NULL
)
WHERE pick = 1
