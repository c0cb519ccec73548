-- uses: stg_laps
SELECT
    track_status_concat,
    contains(track_status_concat, '1') AS is_track_clear,
    contains(track_status_concat, '2') AS is_yellow_flag,
    contains(track_status_concat, '3') AS is_unknown_status_3,
    contains(track_status_concat, '4') AS is_safety_car,
    contains(track_status_concat, '5') AS is_red_flag,
    contains(track_status_concat, '6') AS is_virtual_safety_car,
    contains(track_status_concat, '7') AS is_virtual_safety_car_ending,
    track_status_concat = '1' AS is_only_clear_track
FROM (SELECT DISTINCT track_status_concat FROM stg_laps WHERE track_status_concat IS NOT NULL)
