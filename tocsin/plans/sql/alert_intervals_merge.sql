WITH marked AS (
    SELECT *, coalesce(start_time > max(coalesce(end_time, TIMESTAMP 'infinity')) OVER (
        PARTITION BY region_id ORDER BY start_time, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS begins
    FROM latest_alert_states
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY region_id ORDER BY start_time, record_id) AS period
    FROM marked
)
SELECT region_id, min(start_time) AS start_time, if(bool_or(is_open), NULL, max(end_time)) AS end_time,
    count(*) AS alert_count
FROM numbered
GROUP BY region_id, period
