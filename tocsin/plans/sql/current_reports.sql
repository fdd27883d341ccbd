-- Archive items with a readable date of 2022-02-24 or later.
SELECT *, try_strptime(published, ['%Y-%m-%d', '%B %d, %Y'])::DATE AS report_date, length(text)::INT AS text_length
FROM report_articles
WHERE regexp_full_match(published, '\d{4}-\d\d-\d\d|[A-Za-z]+ \d\d?, \d{4}') AND report_date >= DATE '2022-02-24'
