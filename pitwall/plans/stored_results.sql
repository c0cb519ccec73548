-- uses: landed_results
-- Rows with an id that the raw result table holds once every landing has
-- been loaded in turn: per result key, the rows of its earliest landing.
SELECT
    ('0x' || substr(md5(result_key), 1, 16))::UBIGINT::BIT::BIGINT AS result_id,
    year, event_id, event_name, DriverNumber, BroadcastName, Abbreviation, DriverId,
    TeamName, TeamColor, TeamId, FirstName, LastName, FullName, HeadshotUrl, CountryCode,
    Position, ClassifiedPosition, GridPosition, Q1, Q2, Q3, "Time", Status, Points, Laps,
    landed_at AS loaded_at
FROM (
    SELECT *, min(landed_at) OVER (PARTITION BY result_key) AS first_landed_at
    FROM (
        SELECT *,
            CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|' || DriverNumber AS result_key
        FROM landed_results
    )
    WHERE result_key IS NOT NULL
)
WHERE landed_at = first_landed_at
