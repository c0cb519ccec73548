-- uses: stg_results
SELECT
    ('0x' || substr(md5(CAST(year AS VARCHAR) || '|' || coalesce(driver_number, '') || '|'
        || coalesce(team_id, '')), 1, 16))::UBIGINT::BIT::BIGINT AS season_driver_team_key,
    year, driver_number, team_id,
    max(team_name) AS team_name, max(team_color) AS team_color,
    max(broadcast_name) AS broadcast_name, max(driver_id) AS driver_id,
    max(driver_code) AS driver_code, max(first_name) AS first_name,
    max(last_name) AS last_name, max(full_name) AS full_name,
    max(headshot_url) AS headshot_url, max(country_code) AS country_code
FROM stg_results
GROUP BY year, driver_number, team_id
