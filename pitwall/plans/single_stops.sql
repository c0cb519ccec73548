-- uses: single_laps
SELECT l.year, l.event_id_within_year, l.driver_number, l.lap_number, l.status,
    n.compound AS fitted, l.lap_time + n.lap_time AS two_laps
FROM single_laps l
JOIN single_laps n ON n.year = l.year AND n.event_id_within_year = l.event_id_within_year
    AND n.driver_number = l.driver_number AND n.lap_number = l.lap_number + 1
WHERE n.pit_out - l.pit_in < 60 AND l.status IS NOT NULL AND l.status NOT LIKE '%5'
