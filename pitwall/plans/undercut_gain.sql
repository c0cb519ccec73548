-- uses: single_laps, single_stops
WITH circuits AS (
    SELECT year, RoundNumber AS event_id_within_year, min(trim(Country)) AS country, min(trim(Location)) AS location
    FROM race_calendar
    GROUP BY year, RoundNumber
)
SELECT a.year, a.event_id_within_year, a.driver_number, a.lap_number, b.driver_number AS ahead_driver_number,
    c.country, c.location, a.fitted AS compound,
    (a0.place - b0.place) - (a1.place - b1.place) AS places_gained,
    (a0.clock - b0.clock) - (a1.clock - b1.clock) AS gap_gained_seconds
FROM single_stops a
JOIN single_stops b ON b.year = a.year AND b.event_id_within_year = a.event_id_within_year AND b.lap_number = a.lap_number + 1
JOIN single_laps a0 ON a0.year = a.year AND a0.event_id_within_year = a.event_id_within_year
    AND a0.driver_number = a.driver_number AND a0.lap_number = a.lap_number - 1
JOIN single_laps b0 ON b0.year = b.year AND b0.event_id_within_year = b.event_id_within_year
    AND b0.driver_number = b.driver_number AND b0.lap_number = a.lap_number - 1 AND b0.place = a0.place - 1
LEFT JOIN single_laps a1 ON a1.year = a.year AND a1.event_id_within_year = a.event_id_within_year
    AND a1.driver_number = a.driver_number AND a1.lap_number = a.lap_number + 2
LEFT JOIN single_laps b1 ON b1.year = b.year AND b1.event_id_within_year = b.event_id_within_year
    AND b1.driver_number = b.driver_number AND b1.lap_number = a.lap_number + 2
LEFT JOIN circuits c ON c.year = a.year AND c.event_id_within_year = a.event_id_within_year
