-- The five chat features for every hour from the first message's until 2030.
WITH own AS (
    SELECT utc_hour, count(text) AS messages, coalesce(sum(has_threat), 0)::BIGINT AS threats
    FROM (
        SELECT unnest(range(date_trunc('hour', min(posted_at)), TIMESTAMP '2030-01-01', INTERVAL 1 HOUR))
            AS utc_hour
        FROM chat_message_clean
    )
    LEFT JOIN chat_message_clean ON date_trunc('hour', posted_at) = utc_hour
    GROUP BY utc_hour
), unshifted AS (
    SELECT *, (sum(messages) OVER (hours ROWS 2 PRECEDING))::BIGINT AS last_3,
        (sum(messages) OVER (hours ROWS 23 PRECEDING))::BIGINT AS last_24,
        coalesce(threats - lag(threats) OVER hours, 0) AS difference
    FROM own
    WINDOW hours AS (ORDER BY utc_hour)
)
SELECT utc_hour, lag(messages, 1, 0) OVER hours AS messages_count, lag(threats, 1, 0) OVER hours AS has_threat_sum,
    lag(last_3, 1, 0) OVER hours AS msg_count_last_3h, lag(last_24, 1, 0) OVER hours AS msg_count_last_24h,
    lag(difference, 1, 0) OVER hours AS threat_diff_1h
FROM unshifted
WINDOW hours AS (ORDER BY utc_hour)
