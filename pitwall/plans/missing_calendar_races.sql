SELECT c.year, c.RoundNumber AS event_id, c.EventName AS event_name, c.EventDate AS event_date
FROM race_calendar c
WHERE c.EventFormat IS DISTINCT FROM 'testing'
  AND NOT EXISTS (SELECT 1 FROM lap_timing l WHERE l.year = c.year AND l.event_id = c.RoundNumber)
  AND NOT EXISTS (SELECT 1 FROM race_results r WHERE r.year = c.year AND r.event_id = c.RoundNumber)
