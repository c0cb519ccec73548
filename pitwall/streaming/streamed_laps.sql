-- uses: stored_laps, landed_laps
-- Every arrival applied in landing order: keyed rows of each key's first
-- landing, and keyless rows once per arrival.
SELECT * FROM stored_laps
UNION ALL
SELECT NULL::BIGINT AS lap_id, year, event_id, "Time", Driver, DriverNumber, LapTime, LapNumber,
    Stint, PitOutTime, PitInTime, Sector1Time, Sector2Time, Sector3Time, Sector1SessionTime,
    Sector2SessionTime, Sector3SessionTime, SpeedI1, SpeedI2, SpeedFL, SpeedST, IsPersonalBest,
    Compound, TyreLife, FreshTyre, Team, LapStartTime, TrackStatus, Position, Deleted,
    DeletedReason, FastF1Generated, IsAccurate, landed_at AS loaded_at
FROM landed_laps WHERE LapNumber IS NULL
