WITH ranged AS (
    SELECT *, min(t) OVER () AS t_lo, max(t) OVER () AS t_hi, min(h) OVER () AS h_lo, max(h) OVER () AS h_hi
    FROM (
        SELECT round(temp * 10) AS t, round(humidity * 10) AS h
        FROM weather_readings
        WHERE plausible AND humidity BETWEEN 0 AND 100
    )
)
SELECT if(t_hi = t_lo, 0, least(39, floor(40 * (t - t_lo) / (t_hi - t_lo))))::INT AS temp_bin,
    if(h_hi = h_lo, 0, least(39, floor(40 * (h - h_lo) / (h_hi - h_lo))))::INT AS humidity_bin,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM ranged
GROUP BY temp_bin, humidity_bin
