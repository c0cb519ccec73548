-- Landed results typed as the raw result table stores them: positions and
-- laps rounded half away from zero to BIGINT, NaN to NULL.
SELECT
    year, event_id, event_name, DriverNumber, BroadcastName, Abbreviation, DriverId,
    TeamName, TeamColor, TeamId, FirstName, LastName, FullName, HeadshotUrl, CountryCode,
    CAST(round(CASE WHEN isnan(Position) THEN NULL ELSE Position END) AS BIGINT) AS Position,
    ClassifiedPosition,
    CAST(round(CASE WHEN isnan(GridPosition) THEN NULL ELSE GridPosition END) AS BIGINT) AS GridPosition,
    CASE WHEN isnan(Q1) THEN NULL ELSE Q1 END AS Q1,
    CASE WHEN isnan(Q2) THEN NULL ELSE Q2 END AS Q2,
    CASE WHEN isnan(Q3) THEN NULL ELSE Q3 END AS Q3,
    CASE WHEN isnan("Time") THEN NULL ELSE "Time" END AS "Time",
    Status,
    CASE WHEN isnan(Points) THEN NULL ELSE Points END AS Points,
    CAST(round(CASE WHEN isnan(Laps) THEN NULL ELSE Laps END) AS BIGINT) AS Laps,
    landed_at
FROM race_results
