WITH points AS (
    SELECT round(temp * 10) AS t, round(humidity * 10) AS h, count(*) AS n
    FROM weather_readings
    WHERE plausible AND humidity BETWEEN 0 AND 100
    GROUP BY ALL
), ranged AS (
    SELECT *, min(t) OVER () AS t_lo, greatest(max(t) OVER () - min(t) OVER (), 1) AS t_span,
        min(h) OVER () AS h_lo, greatest(max(h) OVER () - min(h) OVER (), 1) AS h_span
    FROM points
), candidates AS (
    SELECT *, (floor(80 * (t - t_lo) / t_span) + i)::INT AS temp_step, (floor(46 * (h - h_lo) / h_span) + j)::INT AS humidity_step,
        ((80 * (t - t_lo) - temp_step * t_span) * h_span)::BIGINT AS sideways,
        ((46 * (h - h_lo) - humidity_step * h_span) * t_span)::BIGINT AS upwards
    FROM ranged, range(-1, 3) AS across(i), range(-1, 3) AS along(j)
), nearest AS (
    SELECT * FROM candidates
    WHERE temp_step BETWEEN 0 AND 80 AND humidity_step BETWEEN 0 AND 46 AND temp_step % 2 = humidity_step % 2
    QUALIFY row_number() OVER (
        PARTITION BY t, h
        ORDER BY sideways * sideways + 3 * upwards * upwards, temp_step % 2 DESC, temp_step DESC, humidity_step DESC
    ) = 1
)
SELECT temp_step, humidity_step, sum(n)::BIGINT AS row_count,
    any_value((t_lo + temp_step * t_span / 80) / 10) AS temp,
    any_value((h_lo + humidity_step * h_span / 46) / 10) AS humidity,
    sum(n) / sum(sum(n)) OVER () AS share
FROM nearest
GROUP BY temp_step, humidity_step
