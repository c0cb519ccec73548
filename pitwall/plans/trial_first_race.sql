-- uses: landed_laps
-- The latest lap file of the season's first non-testing event, loaded alone
-- into an empty table: every row goes in once, stamped with its landing time.
WITH season AS (SELECT max(year) AS y FROM lap_timing),
event AS (
    SELECT min(RoundNumber) AS e FROM race_calendar, season
    WHERE year = season.y AND EventFormat IS DISTINCT FROM 'testing'
),
race AS (
    SELECT l.* FROM landed_laps l, season, event WHERE l.year = season.y AND l.event_id = event.e
),
latest AS (SELECT * FROM race WHERE landed_at = (SELECT max(landed_at) FROM race))
SELECT ('0x' || substr(md5(CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|'
        || coalesce(DriverNumber, '') || '|' || CAST(LapNumber AS VARCHAR)), 1, 16))::UBIGINT::BIT::BIGINT AS lap_id,
    year, event_id, "Time", Driver, DriverNumber, LapTime, LapNumber, Stint, PitOutTime,
    PitInTime, Sector1Time, Sector2Time, Sector3Time, Sector1SessionTime, Sector2SessionTime,
    Sector3SessionTime, SpeedI1, SpeedI2, SpeedFL, SpeedST, IsPersonalBest, Compound, TyreLife,
    FreshTyre, Team, LapStartTime, TrackStatus, Position, Deleted, DeletedReason,
    FastF1Generated, IsAccurate, landed_at AS loaded_at
FROM latest
