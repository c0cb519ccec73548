-- uses: stored_laps
SELECT
    lap_id, year, event_id AS event_id_within_year, Driver AS driver_code,
    DriverNumber AS driver_number, Team AS team_name, "Time" AS total_session_time_seconds,
    LapTime AS lap_time_seconds, LapStartTime AS lap_start_time_seconds,
    LapNumber AS lap_number, Position AS lap_end_position, Stint AS stint_nr,
    PitOutTime AS pit_out_time_seconds, PitInTime AS pit_in_time_seconds,
    Sector1Time AS sector_1_time_seconds, Sector2Time AS sector_2_time_seconds,
    Sector3Time AS sector_3_time_seconds,
    Sector1SessionTime AS time_of_setting_sector_1_time_seconds,
    Sector2SessionTime AS time_of_setting_sector_2_time_seconds,
    Sector3SessionTime AS time_of_setting_sector_3_time_seconds,
    SpeedI1 AS trap_sector_1_speed, SpeedI2 AS trap_sector_2_speed,
    SpeedFL AS trap_finish_line_speed, SpeedST AS trap_high_speed_zone_speed,
    IsPersonalBest AS is_personal_best, Compound AS compound,
    TyreLife AS tyre_life_in_laps, FreshTyre AS is_fresh_tyre,
    TrackStatus AS track_status_concat, FastF1Generated AS is_fastf1_generated,
    IsAccurate AS is_accurate, loaded_at
FROM stored_laps
WHERE lap_id IS NOT NULL
