WITH ranged AS (
    SELECT x, min(x) OVER () AS lo, max(x) OVER () AS hi
    FROM (SELECT text_length AS x FROM current_reports WHERE text IS NOT NULL)
), binned AS (
    SELECT if(hi = lo, 0, least(29, floor(30 * (x - lo) / (hi - lo))))::INT AS bin, x FROM ranged
), bins AS (
    SELECT unnest(range(30))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM ranged)
)
SELECT bin, (lo + bin * (hi - lo) / 30) AS bin_start, (lo + (bin + 1) * (hi - lo) / 30) AS bin_end,
    count(x) AS row_count
FROM bins LEFT JOIN binned USING (bin)
GROUP BY bin, lo, hi
