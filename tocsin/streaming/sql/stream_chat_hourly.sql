SELECT date_trunc('hour', posted_at) AS utc_hour, count(*) AS messages_count,
    sum(has_threat)::BIGINT AS has_threat_sum
FROM chat_message_clean
GROUP BY 1
