SELECT * EXCLUDE (terms, vocabulary), list_transform(vocabulary,
    lambda chosen: coalesce(len(list_filter(terms, lambda term: term = chosen)), 0)) AS term_counts
FROM (
    SELECT *, (SELECT coalesce(list(term ORDER BY term), []) FROM chat_vocabulary_fit) AS vocabulary
    FROM chat_series
    WHERE utc_hour <= (SELECT max(posted_at) FROM distinct_messages)
)
LEFT JOIN (SELECT utc_hour + INTERVAL 1 HOUR AS utc_hour, list(term) AS terms FROM hourly_terms GROUP BY 1)
    USING (utc_hour)
