-- The real hour of each wall-clock hour from 2020 to 2029, found by watching the clock hour by hour.
WITH shown AS (
    SELECT utc_hour, timezone('Europe/Kyiv', timezone('UTC', utc_hour)) AS local_hour
    FROM (SELECT unnest(range(TIMESTAMP '2020-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 HOUR)) AS utc_hour)
)
SELECT local_hour, min(utc_hour) AS utc_hour FROM shown GROUP BY local_hour HAVING count(*) = 1
UNION ALL
SELECT local_hour - INTERVAL 1 HOUR, utc_hour FROM shown
QUALIFY local_hour = lag(local_hour) OVER (ORDER BY utc_hour) + INTERVAL 2 HOUR
