WITH short AS (
    SELECT length(text) AS x, min(x) OVER () AS lo, max(x) OVER () AS hi FROM distinct_messages WHERE x < 400
), binned AS (
    SELECT if(hi = lo, 0, least(59, 60 * (x - lo) // (hi - lo)))::INT AS bin, x FROM short
), bins AS (
    SELECT unnest(range(60))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM short)
)
SELECT bin, lo + bin * (hi - lo) / 60 AS bin_start, count(x) AS message_count,
    (SELECT median(length(text)) FROM distinct_messages) AS median_length
FROM bins LEFT JOIN binned USING (bin)
GROUP BY bin, lo, hi
