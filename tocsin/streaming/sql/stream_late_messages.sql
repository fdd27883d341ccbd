SELECT channel, utc_hour, count(*) FILTER (received <= utc_hour + INTERVAL 2 HOUR) AS on_time_rows,
    count(*) - on_time_rows AS late_rows
FROM (
    SELECT channel, date_trunc('hour', timezone('UTC', posted_at)) AS utc_hour,
        timezone('UTC', received_at) AS received
    FROM chat_messages
    WHERE posted_at IS NOT NULL
)
GROUP BY channel, utc_hour
