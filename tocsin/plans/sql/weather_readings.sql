-- The export with cities and times read and the measures under their plain names.
SELECT line_no, trim(string_split(city_address, ',')[1], ' ') AS city, city_latitude, city_longitude,
    if(regexp_full_match(day_datetime, '\d{4}-\d\d-\d\d'), try_cast(day_datetime AS DATE), NULL) AS day,
    day + if(regexp_full_match(hour_datetime, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
        try_cast(hour_datetime AS TIME), NULL) AS local_hour,
    COLUMNS('^hour_(.*)') AS '\1',
    hour_temp BETWEEN -40 AND 50 AS plausible
FROM weather_history
