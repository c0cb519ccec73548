WITH l AS (SELECT year, event_id, count(*) AS n FROM lap_timing GROUP BY ALL),
r AS (SELECT year, event_id, count(*) AS n FROM race_results GROUP BY ALL)
SELECT coalesce(l.year, r.year) AS year, coalesce(l.event_id, r.event_id) AS event_id,
    l.n IS NOT NULL AS has_laps, r.n IS NOT NULL AS has_results,
    CAST(coalesce(l.n, 0) AS BIGINT) AS lap_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS result_rows
FROM l FULL OUTER JOIN r ON l.year = r.year AND l.event_id = r.event_id
WHERE l.n IS NULL OR r.n IS NULL
