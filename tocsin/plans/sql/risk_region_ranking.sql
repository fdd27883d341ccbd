SELECT view_hour, region, mean_probability, if(place <= 3 AND NOT pinned, place, NULL)::INT AS danger_place
FROM (
    SELECT view_hour, region, pinned, round(sum(coalesce(probability, 0)) / 24, 9) AS mean_probability,
        row_number() OVER (PARTITION BY view_hour, pinned ORDER BY mean_probability DESC, region) AS place
    FROM (SELECT *, region IN (SELECT region FROM regions WHERE pinned) AS pinned FROM forecast_serve)
    GROUP BY view_hour, region, pinned
)
