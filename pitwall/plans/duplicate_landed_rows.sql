SELECT year, event_id, DriverNumber, LapNumber, landed_at, copies
FROM (SELECT *, count(*) AS copies FROM lap_timing GROUP BY ALL)
WHERE copies >= 2
