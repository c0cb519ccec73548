SELECT year, event_id, DriverNumber, LapNumber, landed_at, lap_key_text,
    ('0x' || substr(md5(lap_key_text), 1, 16))::UBIGINT::BIT::BIGINT AS lap_id
FROM (
    SELECT *, CAST(year AS VARCHAR) || '|' || CAST(event_id AS VARCHAR) || '|'
        || coalesce(DriverNumber, '') || '|'
        || CAST(CAST(round(CASE WHEN isnan(LapNumber) THEN NULL ELSE LapNumber END) AS BIGINT) AS VARCHAR)
        AS lap_key_text
    FROM lap_timing
)
