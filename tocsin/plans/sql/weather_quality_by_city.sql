SELECT coalesce(city, '') AS city, count(*) AS row_count, count(*) - count(local_hour) AS bad_time_rows,
    min(local_hour) AS first_hour, max(local_hour) AS last_hour,
    count(local_hour) - count(DISTINCT local_hour) AS duplicate_rows,
    count(*) FILTER (NOT plausible) AS outlier_rows,
    count(*) - count(temp) AS null_temp, count(*) - count(feelslike) AS null_feelslike,
    count(*) - count(humidity) AS null_humidity, count(*) - count(dew) AS null_dew,
    count(*) - count(precip) AS null_precip, count(*) - count(precipprob) AS null_precipprob,
    count(*) - count(windspeed) AS null_windspeed, count(*) - count(winddir) AS null_winddir,
    count(*) - count(pressure) AS null_pressure, count(*) - count(visibility) AS null_visibility,
    count(*) - count(cloudcover) AS null_cloudcover, count(*) - count(uvindex) AS null_uvindex,
    count(*) - count(preciptype) AS null_preciptype, count(*) - count(conditions) AS null_conditions
FROM weather_readings
GROUP BY 1
