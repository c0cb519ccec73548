-- uses: stored_results
SELECT
    result_id, year, event_id AS event_id_within_year, DriverNumber AS driver_number,
    event_name, BroadcastName AS broadcast_name, DriverId AS driver_id,
    Abbreviation AS driver_code, FirstName AS first_name, LastName AS last_name,
    FullName AS full_name, HeadshotUrl AS headshot_url, CountryCode AS country_code,
    TeamName AS team_name, TeamColor AS team_color, TeamId AS team_id,
    Position AS finishing_position, ClassifiedPosition AS classified_position,
    GridPosition AS grid_position, "Time" AS gap_or_total_driver_race_time_seconds,
    Status AS race_status, Points AS points, Laps AS completed_laps, loaded_at
FROM stored_results
WHERE result_id IS NOT NULL
