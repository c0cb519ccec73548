-- uses: single_laps, single_stops
WITH usual AS (
    SELECT l.year, l.event_id_within_year, l.lap_number, avg(l.lap_time + n.lap_time) AS two_laps
    FROM single_laps l
    JOIN single_laps n ON n.year = l.year AND n.event_id_within_year = l.event_id_within_year
        AND n.driver_number = l.driver_number AND n.lap_number = l.lap_number + 1
    WHERE l.pit_in IS NULL AND l.pit_out IS NULL AND n.pit_in IS NULL AND n.pit_out IS NULL
    GROUP BY l.year, l.event_id_within_year, l.lap_number
), losses AS (
    SELECT s.year, s.event_id_within_year, s.two_laps - u.two_laps AS loss,
        CASE right(s.status, 1) WHEN '1' THEN 'green' WHEN '4' THEN 'safety_car' WHEN '6' THEN 'virtual_safety_car' END AS kind
    FROM single_stops s
    JOIN usual u ON u.year = s.year AND u.event_id_within_year = s.event_id_within_year AND u.lap_number = s.lap_number
    WHERE s.two_laps - u.two_laps IS NOT NULL
), kinds AS (
    SELECT year, event_id_within_year, kind, count(*) AS stops, avg(loss) AS avg_loss
    FROM losses
    WHERE kind IS NOT NULL
    GROUP BY year, event_id_within_year, kind
)
SELECT k.year, k.event_id_within_year, k.kind AS stopped_under, k.stops, k.avg_loss AS avg_loss_seconds,
    coalesce(g.stops, 0) AS green_stops, g.avg_loss AS green_avg_loss_seconds, g.avg_loss - k.avg_loss AS saved_seconds
FROM kinds k
LEFT JOIN kinds g ON g.year = k.year AND g.event_id_within_year = k.event_id_within_year AND g.kind = 'green'
WHERE k.kind <> 'green'
