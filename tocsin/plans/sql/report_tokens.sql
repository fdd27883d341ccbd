WITH placed AS (
    SELECT item_no, unnest(runs) AS word, generate_subscripts(runs, 1) AS place
    FROM (SELECT item_no, regexp_extract_all(lower(text), '\pL+') AS runs FROM current_reports)
), listed AS (
    SELECT item_no, list(coalesce(lemma, word) ORDER BY place) AS tokens
    FROM placed LEFT JOIN (SELECT word, lemma FROM lexicon WHERE kind = 'lemma') USING (word)
    WHERE word NOT IN (SELECT word FROM lexicon WHERE kind = 'report_stop')
    GROUP BY item_no
)
SELECT item_no, report_date, text_length, coalesce(tokens, []) AS tokens
FROM current_reports LEFT JOIN listed USING (item_no)
WHERE text IS NOT NULL
