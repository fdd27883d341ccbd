WITH marked AS (
    SELECT *, coalesce(start_time > max(end_time) OVER (
        PARTITION BY region_id ORDER BY start_time, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS begins
    FROM alert_feed_parse
    WHERE status = 'accepted' AND NOT is_open
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY region_id ORDER BY start_time, record_id) AS period
    FROM marked
)
SELECT region_id, min(start_time) AS start_time, max(end_time) AS end_time, count(*) AS record_count
FROM numbered
GROUP BY region_id, period
