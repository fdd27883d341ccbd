WITH timely AS (
    SELECT DISTINCT timezone('UTC', posted_at) AS posted, date_trunc('hour', posted) AS utc_hour, text
    FROM chat_messages
    WHERE text IS NOT NULL AND timezone('UTC', received_at) BETWEEN posted AND utc_hour + INTERVAL 2 HOUR
)
SELECT utc_hour, count(*) AS messages_count
FROM timely
WHERE utc_hour + INTERVAL 1 HOUR <= (SELECT max(posted) - INTERVAL 2 HOUR FROM timely)
GROUP BY utc_hour
