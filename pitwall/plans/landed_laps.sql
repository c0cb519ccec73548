-- Landed laps typed as the raw lap table stores them: counters rounded half
-- away from zero to BIGINT, NaN to NULL, LapStartDate dropped.
SELECT
    year, event_id,
    CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
    Driver, DriverNumber,
    CASE WHEN isnan(LapTime) THEN NULL ELSE LapTime END AS LapTime,
    CAST(round(CASE WHEN isnan(LapNumber) THEN NULL ELSE LapNumber END) AS BIGINT) AS LapNumber,
    CAST(round(CASE WHEN isnan(Stint) THEN NULL ELSE Stint END) AS BIGINT) AS Stint,
    CASE WHEN isnan(PitOutTime) THEN NULL ELSE PitOutTime END AS PitOutTime,
    CASE WHEN isnan(PitInTime) THEN NULL ELSE PitInTime END AS PitInTime,
    CASE WHEN isnan(Sector1Time) THEN NULL ELSE Sector1Time END AS Sector1Time,
    CASE WHEN isnan(Sector2Time) THEN NULL ELSE Sector2Time END AS Sector2Time,
    CASE WHEN isnan(Sector3Time) THEN NULL ELSE Sector3Time END AS Sector3Time,
    CASE WHEN isnan(Sector1SessionTime) THEN NULL ELSE Sector1SessionTime END AS Sector1SessionTime,
    CASE WHEN isnan(Sector2SessionTime) THEN NULL ELSE Sector2SessionTime END AS Sector2SessionTime,
    CASE WHEN isnan(Sector3SessionTime) THEN NULL ELSE Sector3SessionTime END AS Sector3SessionTime,
    CASE WHEN isnan(SpeedI1) THEN NULL ELSE SpeedI1 END AS SpeedI1,
    CASE WHEN isnan(SpeedI2) THEN NULL ELSE SpeedI2 END AS SpeedI2,
    CASE WHEN isnan(SpeedFL) THEN NULL ELSE SpeedFL END AS SpeedFL,
    CASE WHEN isnan(SpeedST) THEN NULL ELSE SpeedST END AS SpeedST,
    IsPersonalBest, Compound,
    CAST(round(CASE WHEN isnan(TyreLife) THEN NULL ELSE TyreLife END) AS BIGINT) AS TyreLife,
    FreshTyre, Team,
    CASE WHEN isnan(LapStartTime) THEN NULL ELSE LapStartTime END AS LapStartTime,
    TrackStatus,
    CAST(round(CASE WHEN isnan(Position) THEN NULL ELSE Position END) AS BIGINT) AS Position,
    Deleted, DeletedReason, FastF1Generated, IsAccurate, landed_at
FROM lap_timing
