SELECT word, count(*) AS occurrences, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS place
FROM (SELECT unnest(tokens) AS word FROM report_tokens)
GROUP BY word
QUALIFY place <= 20
