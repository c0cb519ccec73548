-- uses: stored_results, landed_results
-- Every arrival applied in landing order: keyed rows of each key's first
-- landing, and keyless rows once per arrival.
SELECT * FROM stored_results
UNION ALL
SELECT NULL::BIGINT AS result_id, year, event_id, event_name, DriverNumber, BroadcastName,
    Abbreviation, DriverId, TeamName, TeamColor, TeamId, FirstName, LastName, FullName,
    HeadshotUrl, CountryCode, Position, ClassifiedPosition, GridPosition, Q1, Q2, Q3, "Time",
    Status, Points, Laps, landed_at AS loaded_at
FROM landed_results WHERE DriverNumber IS NULL
