SELECT year, RoundNumber AS event_id, translate(EventName, ' /', '__') AS event_name,
    EventFormat AS event_format, EventDate AS event_date
FROM race_calendar
WHERE EventFormat IS DISTINCT FROM 'testing'
