SELECT year, month, len(weekdays) AS article_count,
    list_transform(range(1, 8), lambda day: len(list_filter(weekdays, lambda seen: seen = day))) AS weekday_counts,
    quantile_cont(article_count, 0.9) OVER () AS threshold, article_count > threshold AS is_spike
FROM (
    SELECT year(report_date)::INT AS year, month(report_date)::INT AS month, list(isodow(report_date)) AS weekdays
    FROM current_reports
    GROUP BY 1, 2
)
