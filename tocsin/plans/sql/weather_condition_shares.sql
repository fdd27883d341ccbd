WITH ranked AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, sky) AS place, lower(sky) AS label, count(*) AS n
    FROM (SELECT coalesce(conditions, 'unknown') AS sky FROM weather_readings WHERE plausible)
    GROUP BY sky
)
SELECT place::INT AS place, label, n::BIGINT AS row_count,
    coalesce(100 * n / (SELECT sum(n) FROM ranked), 0) AS percent
FROM (
    SELECT * FROM ranked WHERE place <= 5
    UNION ALL SELECT 6, 'other', coalesce(sum(n), 0) FROM ranked WHERE place > 5
)
