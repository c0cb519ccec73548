-- uses: landed_laps
WITH keyed AS (
    SELECT *, CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|'
        || coalesce(DriverNumber, '') || '|' || CAST(LapNumber AS VARCHAR) AS key_text
    FROM landed_laps
),
dated AS (
    SELECT *, min(landed_at) OVER (PARTITION BY key_text) AS first_landed_at
    FROM keyed WHERE key_text IS NOT NULL
),
kept AS (SELECT * FROM dated WHERE landed_at = first_landed_at),
corrections AS (
    SELECT * FROM dated l
    WHERE l.landed_at > l.first_landed_at
      AND NOT EXISTS (
        SELECT 1 FROM kept k
        WHERE k.key_text = l.key_text
          AND k.LapTime IS NOT DISTINCT FROM l.LapTime
          AND k.Deleted IS NOT DISTINCT FROM l.Deleted)
),
chosen AS (
    SELECT key_text, landed_at, first_landed_at, LapTime AS lap_time, Deleted AS deleted
    FROM (
        SELECT *, row_number() OVER (PARTITION BY key_text, landed_at
            ORDER BY LapTime ASC NULLS LAST, Deleted ASC NULLS LAST) AS pick
        FROM corrections)
    WHERE pick = 1
),
first AS (
    SELECT key_text, LapTime AS first_lap_time, Deleted AS first_deleted
    FROM (
        SELECT *, row_number() OVER (PARTITION BY key_text
            ORDER BY LapTime ASC NULLS LAST, Deleted ASC NULLS LAST) AS pick
        FROM kept)
    WHERE pick = 1
)
SELECT c.key_text, c.landed_at, c.first_landed_at, c.lap_time, f.first_lap_time, c.deleted,
    f.first_deleted
FROM chosen c JOIN first f ON c.key_text = f.key_text
