WITH first AS (
    SELECT year, event_id, min(landed_at) AS first_landed_at
    FROM (SELECT year, event_id, landed_at FROM lap_timing
          UNION ALL SELECT year, event_id, landed_at FROM race_results)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT f.year, f.event_id, c.EventDate AS event_date, f.first_landed_at,
        (epoch(f.first_landed_at) - epoch(c.EventDate)) / 86400.0 AS days_late
    FROM first f
    JOIN race_calendar c ON c.year = f.year AND c.RoundNumber = f.event_id
        AND c.EventFormat IS DISTINCT FROM 'testing'
)
WHERE days_late > 7
