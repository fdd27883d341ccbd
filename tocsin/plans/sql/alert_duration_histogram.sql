WITH short AS (
    SELECT seconds, min(seconds) OVER () AS lo, max(seconds) OVER () AS hi
    FROM plausible_alerts
    WHERE seconds <= 18000
), binned AS (
    SELECT if(hi = lo, 0, least(59, floor(60 * (seconds - lo) / (hi - lo))))::INT AS bin, seconds FROM short
), bins AS (
    SELECT unnest(range(60))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM short)
)
SELECT bin, (lo + bin * (hi - lo) / 60) / 60 AS start_min, (lo + (bin + 1) * (hi - lo) / 60) / 60 AS end_min,
    count(seconds) AS alert_count
FROM bins LEFT JOIN binned USING (bin)
GROUP BY bin, lo, hi
