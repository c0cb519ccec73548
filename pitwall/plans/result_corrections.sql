-- uses: landed_results
WITH keyed AS (
    SELECT *, CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|' || DriverNumber
        AS key_text
    FROM landed_results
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
          AND k.ClassifiedPosition IS NOT DISTINCT FROM l.ClassifiedPosition
          AND k.Position IS NOT DISTINCT FROM l.Position
          AND k.Points IS NOT DISTINCT FROM l.Points
          AND k.Status IS NOT DISTINCT FROM l.Status)
),
chosen AS (
    SELECT key_text, landed_at, first_landed_at, ClassifiedPosition AS classified_position,
        Points AS points
    FROM (
        SELECT *, row_number() OVER (PARTITION BY key_text, landed_at
            ORDER BY Points DESC NULLS LAST, ClassifiedPosition ASC NULLS LAST) AS pick
        FROM corrections)
    WHERE pick = 1
),
first AS (
    SELECT key_text, ClassifiedPosition AS first_classified_position, Points AS first_points
    FROM (
        SELECT *, row_number() OVER (PARTITION BY key_text
            ORDER BY Points DESC NULLS LAST, ClassifiedPosition ASC NULLS LAST) AS pick
        FROM kept)
    WHERE pick = 1
)
SELECT c.key_text, c.landed_at, c.first_landed_at, c.classified_position,
    f.first_classified_position, c.points, f.first_points
FROM chosen c JOIN first f ON c.key_text = f.key_text
