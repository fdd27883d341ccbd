WITH days AS (
    SELECT *, unnest(listed) AS day, generate_subscripts(listed, 1) AS day_no
    FROM (SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$.days[*]') AS listed FROM weather_pulls)
), hours AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM (
        SELECT pull_id, fetched_at, city_address, day_no, day ->> 'datetime' AS written_day,
            json_extract(day, '$.hours[*]') AS entries
        FROM days
    )
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY pull_id ORDER BY day_no, entry_no) - 1)::INT AS hour_no,
        written_day || ' ' || (entry ->> 'datetime') AS written
    FROM hours
)
SELECT pull_id, hour_no, fetched_at, string_split(city_address, ',')[1] AS city,
    try_cast(written AS TIMESTAMP) AS local_hour,
    try_cast(entry ->> 'temp' AS DOUBLE) AS temp, try_cast(entry ->> 'feelslike' AS DOUBLE) AS feelslike,
    try_cast(entry ->> 'humidity' AS DOUBLE) AS humidity, try_cast(entry ->> 'dew' AS DOUBLE) AS dew,
    try_cast(entry ->> 'precip' AS DOUBLE) AS precip,
    try_cast(entry ->> 'precipprob' AS DOUBLE) AS precipprob,
    try_cast(entry ->> 'windspeed' AS DOUBLE) AS windspeed,
    try_cast(entry ->> 'winddir' AS DOUBLE) AS winddir, try_cast(entry ->> 'pressure' AS DOUBLE) AS pressure,
    try_cast(entry ->> 'visibility' AS DOUBLE) AS visibility,
    try_cast(entry ->> 'cloudcover' AS DOUBLE) AS cloudcover,
    try_cast(entry ->> 'uvindex' AS DOUBLE) AS uvindex,
    coalesce(replace(replace(entry ->> 'preciptype', '","', '", "'), '"', ''''), 'None') AS preciptype,
    entry ->> 'conditions' AS conditions
FROM numbered
WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND local_hour IS NOT NULL
