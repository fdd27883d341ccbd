SELECT term, (rank() OVER (ORDER BY term) - 1)::INT AS term_index,
    'nlp_' || replace(term, ' ', '_') AS feature_name, occurrences
FROM (SELECT term, count(*) AS occurrences FROM hourly_terms GROUP BY term ORDER BY 2 DESC, term LIMIT 15)
