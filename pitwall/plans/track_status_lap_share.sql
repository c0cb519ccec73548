-- uses: stg_laps
SELECT year, event_id_within_year, count(*) AS laps,
    count(*) FILTER (WHERE track_status_concat = '1') AS clear_only_laps,
    count(*) FILTER (WHERE contains(track_status_concat, '2')) AS yellow_laps,
    count(*) FILTER (WHERE contains(track_status_concat, '4')) AS safety_car_laps,
    count(*) FILTER (WHERE contains(track_status_concat, '6')) AS vsc_laps,
    count(*) FILTER (WHERE contains(track_status_concat, '5')) AS red_flag_laps,
    count(*) FILTER (WHERE track_status_concat IS NULL OR track_status_concat = '') AS null_status_laps
FROM stg_laps
GROUP BY year, event_id_within_year
