WITH readings AS (
    SELECT alarm, unnest(['temp', 'humidity', 'windspeed', 'messages_count']) AS feature,
        round(unnest([temp, humidity, windspeed, messages_count]) * 10) AS x
    FROM panel_core
), kept AS (
    SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM readings
    JOIN (SELECT feature, quantile_cont(x, 0.95) AS cut FROM readings GROUP BY feature) USING (feature)
    WHERE x <= round(cut, 6)
)
SELECT feature, alarm, if(hi = lo, 0, least(39, floor(40 * (x - lo) / (hi - lo))))::INT AS bin,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY feature, alarm) AS share
FROM kept
GROUP BY feature, alarm, bin
