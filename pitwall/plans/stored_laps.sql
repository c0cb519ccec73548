-- uses: landed_laps
-- Rows with an id that the raw lap table holds once every landing has been
-- loaded in turn: per lap key, the rows of its earliest landing.
SELECT
    ('0x' || substr(md5(lap_key), 1, 16))::UBIGINT::BIT::BIGINT AS lap_id,
    year, event_id, "Time", Driver, DriverNumber, LapTime, LapNumber, Stint, PitOutTime,
    PitInTime, Sector1Time, Sector2Time, Sector3Time, Sector1SessionTime,
    Sector2SessionTime, Sector3SessionTime, SpeedI1, SpeedI2, SpeedFL, SpeedST,
    IsPersonalBest, Compound, TyreLife, FreshTyre, Team, LapStartTime, TrackStatus,
    Position, Deleted, DeletedReason, FastF1Generated, IsAccurate, landed_at AS loaded_at
FROM (
    SELECT *, min(landed_at) OVER (PARTITION BY lap_key) AS first_landed_at
    FROM (
        SELECT *,
            CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|'
            || coalesce(DriverNumber, '') || '|' || CAST(LapNumber AS VARCHAR) AS lap_key
        FROM landed_laps
    )
    WHERE lap_key IS NOT NULL
)
WHERE landed_at = first_landed_at
