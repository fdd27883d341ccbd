WITH documents AS (
    SELECT item_no, list_filter(tokens, lambda token: length(token) > 1) AS words, count(*) OVER () AS n
    FROM report_tokens
), runs AS (
    SELECT item_no, n, word || ' ' || lead(word) OVER text AS pair, pair || ' ' || lead(word, 2) OVER text AS triple
    FROM (SELECT item_no, n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM documents)
    WINDOW text AS (PARTITION BY item_no ORDER BY place)
), counts AS (
    SELECT item_no, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT item_no, n, unnest([pair, triple]) AS term FROM runs)
    WHERE term IS NOT NULL
    GROUP BY item_no, n, term
)
SELECT item_no, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_no)) AS weight
FROM (SELECT *, tf * (ln((1 + n) / (1 + df)) + 1) AS raw FROM counts WHERE 100 * df BETWEEN 5 * n AND 95 * n)
