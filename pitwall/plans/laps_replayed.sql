-- uses: landed_laps
-- Rows that loading every landing time of each season in turn inserts into an
-- empty raw table: keyed rows once at their key's first landing, keyless rows
-- once per load that reads their file.
WITH ids AS (
    SELECT *, ('0x' || substr(md5(key_text), 1, 16))::UBIGINT::BIT::BIGINT AS lap_id
    FROM (SELECT *, CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|' || coalesce(DriverNumber, '') || '|' || CAST(LapNumber AS VARCHAR) AS key_text FROM landed_laps)
),
first AS (
    SELECT *, landed_at AS loaded_at
    FROM (SELECT *, min(landed_at) OVER (PARTITION BY key_text) AS first_landed_at
          FROM ids WHERE key_text IS NOT NULL)
    WHERE landed_at = first_landed_at
),
catalog AS (
    SELECT year, load_at, row_number() OVER (PARTITION BY year ORDER BY load_at) - 1 AS load_no
    FROM (SELECT DISTINCT year, landed_at AS load_at FROM ids)
),
loads AS (SELECT year, count(*) AS n_loads FROM catalog GROUP BY year),
files AS (
    SELECT year, event_id, landed_at,
        lead(landed_at) OVER (PARTITION BY year, event_id ORDER BY landed_at) AS next_at
    FROM (SELECT DISTINCT year, event_id, landed_at FROM ids)
),
spans AS (
    SELECT f.year, f.event_id, f.landed_at, s.load_no AS first_no,
        coalesce(x.load_no, n.n_loads) - 1 AS last_no
    FROM files f
    JOIN catalog s ON s.year = f.year AND s.load_at = f.landed_at
    LEFT JOIN catalog x ON x.year = f.year AND x.load_at = f.next_at
    JOIN loads n ON n.year = f.year
),
expanded AS (
    SELECT i.*, c.load_at AS loaded_at
    FROM ids i
    JOIN spans p ON i.year = p.year AND i.event_id = p.event_id AND i.landed_at = p.landed_at
    JOIN catalog c ON c.year = i.year AND c.load_no BETWEEN p.first_no AND p.last_no
    WHERE i.key_text IS NULL
)
SELECT lap_id, year, event_id, "Time", Driver, DriverNumber, LapTime, LapNumber, Stint, PitOutTime, PitInTime, Sector1Time, Sector2Time, Sector3Time, Sector1SessionTime, Sector2SessionTime, Sector3SessionTime, SpeedI1, SpeedI2, SpeedFL, SpeedST, IsPersonalBest, Compound, TyreLife, FreshTyre, Team, LapStartTime, TrackStatus, Position, Deleted, DeletedReason, FastF1Generated, IsAccurate, loaded_at FROM first
UNION ALL
SELECT lap_id, year, event_id, "Time", Driver, DriverNumber, LapTime, LapNumber, Stint, PitOutTime, PitInTime, Sector1Time, Sector2Time, Sector3Time, Sector1SessionTime, Sector2SessionTime, Sector3SessionTime, SpeedI1, SpeedI2, SpeedFL, SpeedST, IsPersonalBest, Compound, TyreLife, FreshTyre, Team, LapStartTime, TrackStatus, Position, Deleted, DeletedReason, FastF1Generated, IsAccurate, loaded_at FROM expanded
