WITH RECURSIVE steps AS (
    SELECT utc_hour AS origin, region_id, 0 AS step, alarm_status_lags AS own, neighbor_alarm_count AS nearby,
        alarms_count_lags[1] AS everywhere, n,
        round(-1.5 + 2 * own[1] - 1.2 * own[3] + 0.6 * own[24] + 0.3 * nearby + everywhere / n, 9) AS z
    FROM (SELECT *, (SELECT count(*) FROM regions) AS n FROM alarm_lag_lists)
    WHERE hour = 0 OR utc_hour = (SELECT max(utc_hour) FROM alarm_lag_lists)
    UNION ALL
    SELECT *, round(-1.5 + 2 * own[1] - 1.2 * own[3] + 0.6 * own[24] + 0.3 * nearby + everywhere / n, 9)
    FROM (
        SELECT here.origin, here.region_id, here.step + 1, [(here.z > 0)::INT] || here.own[:23] AS own,
            count(*) FILTER (there.z > 0) AS nearby,
            count(*) FILTER (here.z > 0) OVER (PARTITION BY here.origin) AS everywhere, here.n
        FROM steps AS here
        LEFT JOIN usable_links AS link ON link.neighbor_id = here.region_id
        LEFT JOIN steps AS there ON there.region_id = link.region_id AND there.origin = here.origin
        WHERE here.step < 24
        GROUP BY here.origin, here.region_id, here.step, here.own, here.z, here.n
    )
)
SELECT origin, region_id, step, origin + to_hours(step) AS utc_hour, nearby AS neighbor_alarm_count,
    everywhere AS alarms_count_1h_ago, 1 / (1 + exp(-z)) AS raw_probability, (z > 0)::INT AS prediction
FROM steps
