SELECT window_end, count(*) FILTER (posted_at >= window_end - INTERVAL 3 HOUR) AS msg_count_last_3h,
    count(*) AS msg_count_last_24h
FROM (
    SELECT posted_at, date_trunc('hour', posted_at) + to_hours(unnest(range(1, 25))) AS window_end
    FROM distinct_messages
)
GROUP BY window_end
