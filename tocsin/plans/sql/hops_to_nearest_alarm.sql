WITH RECURSIVE walks AS (
    SELECT region_id AS source, region_id, 0 AS length FROM regions
    UNION
    SELECT source, neighbor_id, length + 1 FROM walks JOIN usable_links USING (region_id)
    WHERE length < (SELECT count(*) FROM regions)
), nearest AS (
    SELECT paths.region_id, utc_hour, min(length) AS hops
    FROM (SELECT source, region_id, min(length) AS length FROM walks GROUP BY ALL) AS paths
    JOIN alarm_hour_grid AS grid ON grid.region_id = source AND alarm = 1
    GROUP BY ALL
)
SELECT region_id, utc_hour, hops FROM alarm_hour_grid LEFT JOIN nearest USING (region_id, utc_hour)
