-- uses: landed_results
-- Latest landing wins per result key; rows without a driver number are not stored.
WITH keyed AS (
    SELECT *, landed_at AS loaded_at,
        ('0x' || substr(md5(CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|'
            || DriverNumber), 1, 16))::UBIGINT::BIT::BIGINT AS result_id
    FROM landed_results
    WHERE DriverNumber IS NOT NULL
)
SELECT result_id, year, event_id, event_name, DriverNumber, BroadcastName, Abbreviation, DriverId, TeamName, TeamColor, TeamId, FirstName, LastName, FullName, HeadshotUrl, CountryCode, Position, ClassifiedPosition, GridPosition, Q1, Q2, Q3, "Time", Status, Points, Laps, loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY year, event_id, DriverNumber
        ORDER BY loaded_at DESC NULLS LAST, result_id DESC NULLS LAST, year DESC NULLS LAST, event_id DESC NULLS LAST, event_name DESC NULLS LAST, DriverNumber DESC NULLS LAST, BroadcastName DESC NULLS LAST, Abbreviation DESC NULLS LAST, DriverId DESC NULLS LAST, TeamName DESC NULLS LAST, TeamColor DESC NULLS LAST, TeamId DESC NULLS LAST, FirstName DESC NULLS LAST, LastName DESC NULLS LAST, FullName DESC NULLS LAST, HeadshotUrl DESC NULLS LAST, CountryCode DESC NULLS LAST, Position DESC NULLS LAST, ClassifiedPosition DESC NULLS LAST, GridPosition DESC NULLS LAST, Q1 DESC NULLS LAST, Q2 DESC NULLS LAST, Q3 DESC NULLS LAST, "Time" DESC NULLS LAST, Status DESC NULLS LAST, Points DESC NULLS LAST, Laps DESC NULLS LAST) AS pick
    FROM keyed
)
WHERE pick = 1
