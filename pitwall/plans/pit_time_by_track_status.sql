-- uses: rpt_pit_efficiency
SELECT year, previous_lap_final_track_status, count(*) AS stops,
    count(*) FILTER (WHERE is_valid_pit_efficiency_event) AS valid_stops,
    avg(pit_length_seconds) AS avg_pit_seconds, max(pit_length_seconds) AS max_pit_seconds,
    avg(CASE WHEN is_valid_pit_efficiency_event THEN pit_length_seconds END) AS avg_valid_pit_seconds
FROM rpt_pit_efficiency
WHERE pit_length_seconds IS NOT NULL
GROUP BY year, previous_lap_final_track_status
