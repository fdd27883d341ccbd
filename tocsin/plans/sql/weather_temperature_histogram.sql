WITH ranged AS (
    SELECT x, min(x) OVER () AS lo, max(x) OVER () AS hi
    FROM (SELECT round(temp * 10) AS x FROM weather_readings WHERE plausible)
), binned AS (
    SELECT if(hi = lo, 0, least(39, floor(40 * (x - lo) / (hi - lo))))::INT AS bin, x FROM ranged
), bins AS (
    SELECT unnest(range(40))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM ranged)
)
SELECT bin, (lo + bin * (hi - lo) / 40) / 10 AS bin_start, (lo + (bin + 1) * (hi - lo) / 40) / 10 AS bin_end,
    count(x) AS row_count
FROM bins LEFT JOIN binned USING (bin)
GROUP BY bin, lo, hi
