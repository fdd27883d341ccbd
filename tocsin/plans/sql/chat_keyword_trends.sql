WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(wall)), max(wall), INTERVAL 1 MONTH)) AS month
    FROM message_words
)
SELECT last_day(month) AS month_end, keyword,
    count(*) FILTER (contains(array_to_string(words, ' '), keyword)) AS mentions
FROM (SELECT month, unnest(['шахед', 'балістика', 'міг', 'кинджал']) AS keyword FROM months)
LEFT JOIN message_words ON date_trunc('month', wall) = month
GROUP BY month, keyword
