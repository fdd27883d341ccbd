-- Every word and adjacent pair of each hour's document.
SELECT utc_hour,
    unnest(words || list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) AS term
FROM (
    SELECT date_trunc('hour', posted_at) AS utc_hour, flatten(list(words ORDER BY posted_at, text)) AS words
    FROM message_words
    GROUP BY 1
)
