WITH totals AS (SELECT term, round(sum(weight), 6) AS total_weight FROM report_tfidf GROUP BY term)
SELECT * FROM (
    SELECT 'top' AS side, (row_number() OVER (ORDER BY total_weight DESC, term))::INT AS place, * FROM totals
    UNION ALL
    SELECT 'bottom', (row_number() OVER (ORDER BY total_weight, term))::INT, * FROM totals
)
WHERE place <= 20
