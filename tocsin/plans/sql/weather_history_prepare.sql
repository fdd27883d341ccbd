SELECT city, local_hour,
    last_value(nullif(temp, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS temp,
    last_value(nullif(feelslike, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS feelslike,
    last_value(nullif(humidity, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS humidity,
    last_value(nullif(dew, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS dew,
    last_value(nullif(precip, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS precip,
    last_value(nullif(precipprob, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS precipprob,
    last_value(nullif(windspeed, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS windspeed,
    last_value(nullif(winddir, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS winddir,
    last_value(nullif(pressure, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS pressure,
    last_value(nullif(visibility, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS visibility,
    last_value(nullif(cloudcover, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS cloudcover,
    last_value(nullif(uvindex, 'NaN'::DOUBLE) IGNORE NULLS) OVER past AS uvindex,
    coalesce(preciptype, 'None') AS preciptype, coalesce(conditions, 'unknown') AS conditions
FROM (
    SELECT * FROM weather_readings
    WHERE plausible AND city <> '' AND local_hour IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY city, local_hour)
)
WINDOW past AS (PARTITION BY city ORDER BY local_hour)
