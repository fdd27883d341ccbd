SELECT monday::DATE + 6 AS week_end, count(text) AS message_count
FROM (
    SELECT unnest(generate_series(date_trunc('week', min(wall)), max(wall), INTERVAL 7 DAY)) AS monday
    FROM distinct_messages
)
LEFT JOIN distinct_messages ON date_trunc('week', wall) = monday
GROUP BY monday
