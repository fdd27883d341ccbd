WITH counts AS (
    SELECT posted_at, text, term, count(*) AS tf
    FROM (SELECT posted_at, text, unnest(words) AS term FROM message_words)
    GROUP BY ALL
), chosen AS (
    SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS df, (SELECT count(*) FROM message_words) AS n
    FROM counts
    GROUP BY term
    ORDER BY occurrences DESC, term
    LIMIT 20
), weighed AS (
    SELECT *, tf * (ln((1 + n) / (1 + df)) + 1) AS raw,
        raw / sqrt(sum(raw * raw) OVER (PARTITION BY posted_at, text)) AS weight
    FROM counts JOIN chosen USING (term)
)
SELECT term, occurrences, df, sum(weight) / n AS mean_tfidf FROM weighed GROUP BY term, occurrences, df, n
