WITH steps AS (
    SELECT weather.*, date_diff('hour', origin.utc_hour, weather.utc_hour)::INT AS step,
        timezone('Europe/Kyiv', timezone('UTC', weather.utc_hour)) AS wall,
        messages_count, has_threat_sum, msg_count_last_3h, msg_count_last_24h, threat_diff_1h
    FROM panel_core AS origin JOIN weather_hour_grid AS weather USING (region_id)
    WHERE origin.utc_hour = (SELECT max(utc_hour) FROM panel_core) AND step BETWEEN 0 AND 24
    QUALIFY count(*) OVER (PARTITION BY region_id) = 25
)
SELECT region_id, step, utc_hour,
    last_value(temp IGNORE NULLS) OVER past AS temp,
    last_value(feelslike IGNORE NULLS) OVER past AS feelslike,
    last_value(humidity IGNORE NULLS) OVER past AS humidity, last_value(dew IGNORE NULLS) OVER past AS dew,
    last_value(precip IGNORE NULLS) OVER past AS precip,
    last_value(precipprob IGNORE NULLS) OVER past AS precipprob,
    last_value(windspeed IGNORE NULLS) OVER past AS windspeed,
    last_value(winddir IGNORE NULLS) OVER past AS winddir,
    last_value(pressure IGNORE NULLS) OVER past AS pressure,
    last_value(visibility IGNORE NULLS) OVER past AS visibility,
    last_value(cloudcover IGNORE NULLS) OVER past AS cloudcover,
    last_value(uvindex IGNORE NULLS) OVER past AS uvindex,
    preciptype_code, conditions_code,
    hour(wall)::INT AS hour, (isodow(wall) - 1)::INT AS day_of_week, (isodow(wall) >= 6)::INT AS is_weekend,
    messages_count, has_threat_sum, msg_count_last_3h, msg_count_last_24h, threat_diff_1h
FROM steps
WINDOW past AS (PARTITION BY region_id ORDER BY step)
