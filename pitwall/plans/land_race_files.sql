WITH kept AS (
    SELECT l.* FROM lap_timing l
    WHERE NOT EXISTS (SELECT 1 FROM race_calendar c
        WHERE c.year = l.year AND c.RoundNumber = l.event_id AND c.EventFormat = 'testing')
)
SELECT year, event_id, "Time", Driver, DriverNumber, LapTime, LapNumber, Stint, PitOutTime,
    PitInTime, Sector1Time, Sector2Time, Sector3Time, Sector1SessionTime, Sector2SessionTime,
    Sector3SessionTime, SpeedI1, SpeedI2, SpeedFL, SpeedST, IsPersonalBest, Compound, TyreLife,
    FreshTyre, Team, LapStartTime, TrackStatus, Position, Deleted, DeletedReason,
    FastF1Generated, IsAccurate, landed_at, LapStartDate
FROM (SELECT *, max(landed_at) OVER (PARTITION BY year, event_id) AS latest FROM kept)
WHERE landed_at = latest
